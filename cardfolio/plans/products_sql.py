"""DuckDB SQL stating what the jobs on vendor products return, over views named after the landed tables."""

from __future__ import annotations

from cardfolio.plans.items_sql import SPLIT_CARDS_TOKENS
from cardfolio.plans.prices_sql import QUOTES
from cardfolio.plans.sql_common import CURRENT, printing_uuid, uuid5

# Own products, and those of the same group whose name adds a remark in parentheses.
_OWNERS = f"""own AS (SELECT DISTINCT c.id, c.market_product_id AS product_id, {printing_uuid("c.id")} AS uuid FROM cur c
  WHERE c.market_product_id IS NOT NULL),
versions AS (
  SELECT DISTINCT v.product_id, o.uuid, CASE WHEN contains(substr(v.name, length(b.name) + 3), 'Etched') THEN 'etched'
    ELSE 'alternative' END AS source
  FROM own o JOIN vendor_catalog b USING (product_id)
  JOIN vendor_catalog v ON v.group_id = b.group_id AND starts_with(v.name, b.name || ' (') AND ends_with(v.name, ')')
  WHERE NOT regexp_matches(substr(v.name, length(b.name) + 3, length(v.name) - length(b.name) - 3), '[()]')
    AND regexp_matches(substr(v.name, length(b.name) + 3), 'Etched|Foil'))"""

RANKED_PRODUCT_PRICES = QUOTES + CURRENT.replace("WITH cur AS", ", cur AS", 1) + f""",
{_OWNERS},
owners AS (
  SELECT product_id, uuid, 1 AS place FROM own
  UNION ALL SELECT product_id, uuid, 2 FROM versions WHERE source = 'etched' AND (product_id, uuid) NOT IN (SELECT (product_id, uuid) FROM own)
  UNION ALL SELECT product_id, min(uuid), 3 FROM versions WHERE source = 'alternative' AND product_id NOT IN (SELECT product_id FROM own)
    AND product_id NOT IN (SELECT product_id FROM versions WHERE source = 'etched') GROUP BY 1 HAVING count(DISTINCT uuid) = 1),
mapped AS (
  SELECT o.uuid, strftime(quote_date, '%Y-%m-%d') AS price_date, 'paper' AS source, provider, price_kind AS price_type,
    CASE WHEN finish = 'normal' THEN 'normal' WHEN place = 2 THEN 'etched' ELSE 'foil' END AS finish, price, currency, place, product_id
  FROM quotes q JOIN owners o ON o.product_id = TRY_CAST(q.source_id AS BIGINT) WHERE provider = 'northmarket')
SELECT uuid, price_date, source, provider, price_type, finish, price, currency FROM mapped
QUALIFY row_number() OVER (PARTITION BY uuid, price_date, source, provider, price_type, finish
                           ORDER BY place, product_id, price DESC) = 1"""

VENDOR_SKUS = CURRENT + f""",
kinds AS ({SPLIT_CARDS_TOKENS.replace(CURRENT, "")}),
{_OWNERS},
owners AS (
  SELECT product_id, uuid, CASE kind WHEN 'token' THEN 2 ELSE 1 END AS place FROM own JOIN kinds USING (id)
  UNION ALL SELECT product_id, uuid, CASE source WHEN 'etched' THEN 3 ELSE 4 END FROM versions
  UNION ALL SELECT vendor_product_id, {uuid5("trim(product_name)")}, 5 FROM sealed_products),
skus AS (SELECT product_id, unnest(skus, recursive := true) FROM vendor_catalog)
SELECT uuid, sku_id, product_id, ['base', 'token', 'etched', 'alternative', 'sealed'][place] AS source,
  CASE printing_id WHEN 1 THEN 'NON FOIL' WHEN 2 THEN 'FOIL' ELSE 'UNKNOWN' END AS printing,
  CASE condition_id WHEN 1 THEN 'NEAR MINT' WHEN 2 THEN 'LIGHTLY PLAYED' WHEN 3 THEN 'MODERATELY PLAYED'
    WHEN 4 THEN 'HEAVILY PLAYED' WHEN 5 THEN 'DAMAGED' WHEN 6 THEN 'UNOPENED' ELSE 'UNKNOWN' END AS condition,
  CASE place WHEN 3 THEN 'ETCHED' END AS finish
FROM skus JOIN owners USING (product_id)
QUALIFY row_number() OVER (PARTITION BY uuid, sku_id ORDER BY place, product_id, printing_id, condition_id) = 1"""

REFERENCE_SQL = {}
