"""DuckDB SQL stating what the valuation jobs return, over views named after the landed tables."""

from __future__ import annotations

from cardfolio.plans.sql_common import CURRENT, printing_uuid

_PRICES = """prices AS (
  SELECT uuid, finish, price_date, max(price) AS price FROM price_archive
  WHERE source = 'paper' AND price_type = 'retail' AND provider = 'northmarket' AND price IS NOT NULL GROUP BY ALL)"""

DECK_PRICE_HISTORY = "WITH " + _PRICES + """,
entries AS (
  SELECT deck_name, unnest(coalesce(main_board, []) || coalesce(side_board, []) || coalesce(commander, [])) AS e
  FROM deck_lists),
cards AS (
  SELECT deck_name, e.uuid AS uuid, coalesce(e.count, 1) AS n,
    CASE WHEN e.is_etched THEN 'etched' WHEN e.is_foil THEN 'foil' ELSE 'normal' END AS finish FROM entries),
days AS (SELECT DISTINCT price_date FROM prices),
valued AS (
  SELECT c.deck_name, c.price_date, c.n, p.price
  FROM (SELECT * FROM cards, days) c ASOF LEFT JOIN prices p
    ON p.uuid = c.uuid AND p.finish = c.finish AND p.price_date <= c.price_date)
SELECT d.deck_name, d.price_date, sum(v.n * v.price) AS total_price, coalesce(sum(v.n), 0)::BIGINT AS n_cards,
  coalesce(sum(v.n) FILTER (WHERE v.price IS NOT NULL), 0)::BIGINT AS n_priced
FROM (SELECT DISTINCT deck_name, price_date FROM deck_lists, days) d LEFT JOIN valued v USING (deck_name, price_date)
GROUP BY ALL"""

PACK_EXPECTED_VALUE = "WITH " + _PRICES + """,
latest AS (SELECT uuid, finish, arg_max(price, price_date) AS price FROM prices WHERE price_date <= '2026-12-31' GROUP BY ALL),
docs AS (SELECT DISTINCT set_code, booster_json::JSON AS j FROM release_sets WHERE booster_json IS NOT NULL),
boosters AS (SELECT set_code, k AS booster, j -> k AS b FROM (SELECT *, unnest(json_keys(j)) AS k FROM docs)),
sheets AS (SELECT set_code, booster, k AS sheet, b -> 'sheets' -> k AS s
           FROM (SELECT *, unnest(json_keys(b -> 'sheets')) AS k FROM boosters)),
cards AS (SELECT set_code, booster, sheet, coalesce((s ->> 'foil')::BOOLEAN, false) AS foil, k AS uuid,
            (s -> 'cards' ->> k)::DOUBLE AS w FROM (SELECT *, unnest(json_keys(s -> 'cards')) AS k FROM sheets)),
means AS (
  SELECT set_code, booster, sheet, sum(w * coalesce(price, 0)) / sum(w) AS price,
    coalesce(sum(w) FILTER (WHERE price IS NOT NULL), 0) / sum(w) AS priced
  FROM cards c LEFT JOIN latest l ON l.uuid = c.uuid AND l.finish = if(c.foil, 'foil', 'normal') GROUP BY ALL),
layouts AS (SELECT set_code, booster, l, coalesce((l ->> 'weight')::DOUBLE, 1) AS w
            FROM (SELECT set_code, booster, unnest((b -> 'boosters')::JSON[]) AS l FROM boosters)),
chances AS (SELECT *, w / sum(w) OVER (PARTITION BY set_code, booster) AS p FROM layouts),
draws AS (SELECT set_code, booster, k AS sheet, p * (l -> 'contents' ->> k)::DOUBLE AS n
          FROM (SELECT *, unnest(json_keys(l -> 'contents')) AS k FROM chances)),
sums AS (SELECT set_code, booster, sum(n) AS n, sum(n * price) AS price, sum(n * priced) AS priced
         FROM draws JOIN means USING (set_code, booster, sheet) GROUP BY ALL)
SELECT set_code, booster, coalesce(n, 0) AS n_cards, coalesce(price, 0) AS expected_price,
  CASE WHEN n > 0 THEN priced / n END AS priced_share
FROM (SELECT DISTINCT set_code, booster FROM boosters) LEFT JOIN sums USING (set_code, booster)"""

# The lowest current price of each canonical entity.
CHEAPEST_PRINTINGS = CURRENT + f""",
offers AS (
  SELECT * FROM price_archive
  WHERE source = 'paper' AND price_type = 'retail' AND upper(currency) = 'USD' AND price > 0
    AND price_date BETWEEN '2026-10-02' AND '2026-12-31'
  QUALIFY row_number() OVER (PARTITION BY uuid, provider, finish ORDER BY price_date DESC, price DESC) = 1)
SELECT oracle_id, id, upper(set_code) AS set_code, provider, finish, price_date, price
FROM offers JOIN (SELECT *, {printing_uuid("id")} AS uuid FROM cur WHERE oracle_id IS NOT NULL) USING (uuid)
QUALIFY row_number() OVER (PARTITION BY oracle_id ORDER BY price, price_date DESC, id, provider, finish) = 1"""

REFERENCE_SQL = {
    "cheapest_printings": CHEAPEST_PRINTINGS,
    "deck_price_history": DECK_PRICE_HISTORY,
    "pack_expected_value": PACK_EXPECTED_VALUE,
}
