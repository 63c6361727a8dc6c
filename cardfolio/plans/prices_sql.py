"""DuckDB SQL stating what the price jobs return, over views named after the landed tables."""

from __future__ import annotations

from cardfolio.plans.sql_common import CURRENT, printing_uuid

# Price of a landed quote: integer cents for the cents vendor, else the text without '$' and ',' as a decimal.
_PARSED = "TRY_CAST(nullif(regexp_replace(trim(price_text), '[$,]', '', 'g'), '') AS DECIMAL(38, 10))"
_PRICE = f"""CASE WHEN provider = 'pennypool' THEN CASE WHEN price_cents > 0 THEN price_cents / 100.0 END
              ELSE CAST({_PARSED} AS DOUBLE) END"""

# Typed latest quote per (provider, source id, finish, kind, date).
QUOTES = f"""WITH typed AS (
  SELECT provider, source_id, coalesce(lower(trim(sub_type)), 'normal') AS finish, price_kind, quote_date,
         {_PRICE} AS price, upper(currency) AS currency, received_at, quantity
  FROM price_feed),
quotes AS (
  SELECT * FROM typed WHERE price > 0
  QUALIFY row_number() OVER (PARTITION BY provider, source_id, finish, price_kind, quote_date
                             ORDER BY received_at DESC, price DESC) = 1)"""

PARSE_VENDOR_QUOTES = QUOTES + """
SELECT provider, source_id, finish, price_kind, quote_date, price, currency, received_at FROM quotes"""

_HISTORY = "strftime(quote_date, '%Y-%m-%d') AS price_date, 'paper' AS source, provider, price_kind AS price_type"

_ITEMS = CURRENT.replace("WITH cur AS", ", cur AS", 1)
_KEY = "uuid, price_date, source, provider, price_type, finish"
_ETCHED_ONLY = "coalesce(list_contains(c.finishes, 'etched') AND NOT list_contains(c.finishes, 'foil'), false)"

# Product-id vendor: every current item with the product; lowest product id wins a key.
_VP = f"""SELECT {_KEY}, price, currency FROM (
  SELECT {printing_uuid("c.id")} AS uuid, {_HISTORY},
         CASE WHEN q.finish = 'normal' THEN 'normal' WHEN {_ETCHED_ONLY} THEN 'etched' ELSE 'foil' END AS finish,
         q.price, q.currency, c.market_product_id AS pid
  FROM quotes q JOIN cur c ON c.market_product_id = TRY_CAST(q.source_id AS BIGINT)
  WHERE q.provider = 'northmarket') m
QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY pid, price DESC) = 1"""

# Integer-cents vendor by printing id, and euro trends by euro market id; greatest price wins a key.
_CT = f"""SELECT * FROM (
  SELECT {printing_uuid("source_id")} AS uuid, {_HISTORY}, finish, price, currency
  FROM quotes WHERE provider = 'pennypool'
  UNION ALL
  SELECT {printing_uuid("c.id")} AS uuid, {_HISTORY},
         CASE WHEN q.finish = 'foil' AND {_ETCHED_ONLY} THEN 'etched' ELSE q.finish END AS finish, q.price, q.currency
  FROM quotes q JOIN cur c ON c.eu_market_id = TRY_CAST(q.source_id AS BIGINT)
  WHERE q.provider = 'euromart') u
WHERE price > 0
QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY price DESC) = 1"""

# Listing vendor: known printings, price and quantity above 0; latest receipt wins a key.
_LP = f"""SELECT {printing_uuid("source_id")} AS uuid, {_HISTORY}, finish, price, currency
FROM quotes
WHERE provider = 'cardvault' AND price > 0 AND quantity > 0 AND source_id IN (SELECT id FROM cur)
QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY received_at DESC, price DESC) = 1"""

VENDOR_PRICE_PRIORITY = QUOTES + _ITEMS + "\n" + _VP
CENTS_AND_TREND_UNPIVOT = QUOTES + _ITEMS + "\n" + _CT
LISTING_PRICES = QUOTES + _ITEMS + "\n" + _LP


def _clean_archive(where: str = "") -> str:
    """Archive rows with a price; a repeated six-column key keeps the greatest (price, currency)."""
    return f"""SELECT {_KEY}, price, currency FROM price_archive WHERE price IS NOT NULL {where}
QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY price DESC, currency DESC) = 1"""


NINETY_DAY_WINDOW = _clean_archive("AND price_date >= '2026-10-02'")

FLATTEN_PRICE_DOCUMENT = NINETY_DAY_WINDOW

ARCHIVE_UPSERT = QUOTES + _ITEMS + f""",
new_rows AS (
  SELECT * FROM ({_VP}) UNION ALL SELECT * FROM ({_CT}) UNION ALL SELECT * FROM ({_LP})),
archive AS ({_clean_archive()})
SELECT * FROM new_rows
UNION ALL
SELECT a.* FROM archive a ANTI JOIN new_rows n USING ({_KEY})"""

# Nested per-uuid document: source > provider > {buylist, currency, retail} > finish > date > price, keys sorted.
NESTED_PRICE_DOCUMENT = "WITH w AS (" + NINETY_DAY_WINDOW + """),
f AS (SELECT uuid, source, provider, price_type, finish, min(currency) AS cur,
             '{' || string_agg(to_json(price_date) || ':' || to_json(price), ',' ORDER BY price_date) || '}' AS j
      FROM w GROUP BY ALL),
t AS (SELECT uuid, source, provider, price_type, min(cur) AS cur,
             '{' || string_agg(to_json(finish) || ':' || j, ',' ORDER BY finish) || '}' AS j
      FROM f GROUP BY ALL),
p AS (SELECT uuid, source, provider,
             '{"buylist":' || coalesce(max(j) FILTER (WHERE price_type = 'buylist'), '{}') || ',"currency":'
             || to_json(min(cur)) || ',"retail":' || coalesce(max(j) FILTER (WHERE price_type = 'retail'), '{}')
             || '}' AS j
      FROM t GROUP BY ALL),
s AS (SELECT uuid, source, '{' || string_agg(to_json(provider) || ':' || j, ',' ORDER BY provider) || '}' AS j
      FROM p GROUP BY ALL)
SELECT uuid, '{' || string_agg(to_json(source) || ':' || j, ',' ORDER BY source) || '}' AS prices_json
FROM s GROUP BY uuid"""

RESTART_PRICE_DAY = """SELECT uuid, price_date, source, provider, price_type, finish, price, currency
FROM price_archive WHERE price_date = '2026-12-15'"""

QUOTE_PARSE_COUNTS = QUOTES + f""",
counts AS (
  SELECT provider, count(*) AS n_rows,
         count(*) FILTER (WHERE provider <> 'pennypool' AND price_text IS NOT NULL AND {_PARSED} IS NULL)
           AS n_unparseable,
         count(*) FILTER (WHERE coalesce({_PRICE} <= 0, true)) AS n_dropped
  FROM price_feed GROUP BY provider)
SELECT c.provider, c.n_rows, c.n_unparseable, c.n_dropped, coalesce(q.n, 0) AS n_quotes
FROM counts c LEFT JOIN (SELECT provider, count(*) AS n FROM quotes GROUP BY provider) q USING (provider)"""

LISTING_IDS_BY_FINISH = """WITH l AS (
  SELECT printing_id, listing_id, CASE WHEN coalesce(contains(variation, 'Foil Etched'), false) THEN 'etched'
    WHEN lower(is_foil) = 'true' THEN 'foil' ELSE 'nonfoil' END AS finish
  FROM vendor_listings WHERE printing_id IS NOT NULL)
SELECT printing_id, max(listing_id) FILTER (WHERE finish = 'nonfoil')::VARCHAR AS nonfoil_id,
  max(listing_id) FILTER (WHERE finish = 'foil')::VARCHAR AS foil_id,
  max(listing_id) FILTER (WHERE finish = 'etched')::VARCHAR AS etched_id
FROM l GROUP BY printing_id"""

REFERENCE_SQL = {
    "listing_ids_by_finish": LISTING_IDS_BY_FINISH,
    "parse_vendor_quotes": PARSE_VENDOR_QUOTES,
    "price_feed_streaming": PARSE_VENDOR_QUOTES,
    "vendor_price_priority": VENDOR_PRICE_PRIORITY,
    "cents_and_trend_unpivot": CENTS_AND_TREND_UNPIVOT,
    "listing_prices": LISTING_PRICES,
    "ninety_day_window": NINETY_DAY_WINDOW,
    "flatten_price_document": FLATTEN_PRICE_DOCUMENT,
    "restart_price_day": RESTART_PRICE_DAY,
    "archive_upsert": ARCHIVE_UPSERT,
    "quote_parse_counts": QUOTE_PARSE_COUNTS,
    "nested_price_document": NESTED_PRICE_DOCUMENT,
}
