"""DuckDB SQL stating what the vendor and identifier jobs return, over views named after the landed tables."""

from __future__ import annotations

from cardfolio.plans.sql_common import CURRENT, STABLE, printing_uuid

ENRICH_WITH_VENDOR_PRODUCT = CURRENT + """
SELECT c.id, v.name AS product_name, v.group_name,
       coalesce(list_transform(v.skus, lambda s: s.sku_id), []::BIGINT[]) AS sku_ids
FROM cur c LEFT JOIN vendor_catalog v ON v.product_id = c.market_product_id"""

CASCADE_MATCH = CURRENT + r""",
vk AS (SELECT product_id, regexp_replace(lower(trim(group_name)), ': extras$', '') AS rel,
              regexp_replace(lower(name), ' \([^)]*\)$', '') AS nm,
              regexp_replace(extended_number, '^0+(.)', '\1') AS num, extended_number IS NULL AS no_number
       FROM vendor_catalog),
rel AS (SELECT upper(set_code) AS code, min(lower(trim(set_name))) AS rel FROM release_sets GROUP BY 1),
it AS (SELECT c.id, c.market_product_id, r.rel, lower(trim(c.name)) AS nm,
              regexp_replace(c.collector_number, '^0+(.)', '\1') AS num
       FROM cur c LEFT JOIN rel r ON r.code = upper(c.set_code)),
m AS (
  SELECT it.id,
    (SELECT min(product_id) FROM vendor_catalog v WHERE v.product_id = it.market_product_id) AS own,
    (SELECT min(product_id) FROM vk WHERE vk.rel = it.rel AND vk.nm = it.nm AND vk.num = it.num) AS by_number,
    (SELECT min(product_id) FROM vk WHERE vk.rel = it.rel AND vk.nm = it.nm AND vk.no_number) AS by_name
  FROM it)
SELECT id, coalesce(own, by_number, by_name) AS product_id,
  CASE WHEN own IS NOT NULL THEN 'own' WHEN by_number IS NOT NULL THEN 'number' WHEN by_name IS NOT NULL THEN 'name' END
    AS level
FROM m"""

VENDOR_GROUP_MATCH = """WITH g AS (SELECT group_id, min(group_name) AS group_name FROM vendor_catalog GROUP BY group_id)
SELECT g.group_id, g.group_name,
  (SELECT min(r.set_code) FROM release_sets r
   WHERE lower(trim(r.set_name)) = lower(trim(g.group_name))
      OR lower(trim(r.set_name)) || ': extras' = lower(trim(g.group_name))) AS set_code
FROM g"""

FOIL_ETCHED_PAIRS = r"""WITH s AS (
  SELECT product_id AS sid, group_id, regexp_extract(name, '^(.*) \(([^)]*(Foil|Etched))\)$', 1) AS base_name,
         contains(regexp_extract(name, '^(.*) \(([^)]*(Foil|Etched))\)$', 2), 'Etched') AS etched
  FROM vendor_catalog WHERE regexp_matches(name, '^(.*) \(([^)]*(Foil|Etched))\)$')),
known AS (SELECT DISTINCT market_product_id AS k FROM card_feed WHERE market_product_id IS NOT NULL),
p AS (
  SELECT b.product_id AS bid, s.sid, s.etched,
         b.product_id IN (SELECT k FROM known) AS bk, s.sid IN (SELECT k FROM known) AS sk
  FROM s JOIN vendor_catalog b ON b.group_id = s.group_id AND b.name = s.base_name),
o AS (
  SELECT CASE WHEN sk AND NOT bk THEN sid ELSE bid END AS base_id,
         CASE WHEN sk AND NOT bk THEN bid ELSE sid END AS alt_id, etched
  FROM p WHERE NOT (bk AND sk))
SELECT base_id, alt_id FROM o
QUALIFY row_number() OVER (PARTITION BY base_id ORDER BY etched, alt_id) = 1"""

SKU_NESTING = CURRENT + f""",
s AS (SELECT product_id, contains(name, 'Etched') AS is_etched, unnest(skus, recursive := true) FROM vendor_catalog)
SELECT DISTINCT {printing_uuid("c.id")} AS uuid, s.sku_id,
  CASE s.printing_id WHEN 1 THEN 'NON FOIL' WHEN 2 THEN 'FOIL' ELSE 'UNKNOWN' END AS printing,
  CASE s.condition_id WHEN 1 THEN 'NEAR MINT' WHEN 2 THEN 'LIGHTLY PLAYED' WHEN 3 THEN 'MODERATELY PLAYED'
       WHEN 4 THEN 'HEAVILY PLAYED' WHEN 5 THEN 'DAMAGED' ELSE 'UNKNOWN' END AS condition,
  s.is_etched
FROM s JOIN cur c ON c.market_product_id = s.product_id"""

WIDE_IDENTIFIER_LOOKUP = CURRENT + """,
l AS (SELECT source_id AS id, count(*) AS n_legacy FROM legacy_uuids GROUP BY 1),
p AS (SELECT target_id AS id, count(*) AS n_patches FROM field_patches GROUP BY 1),
ids AS (SELECT id FROM l UNION SELECT id FROM p UNION SELECT id FROM cur)
SELECT ids.id, coalesce(l.n_legacy, 0) AS n_legacy, coalesce(p.n_patches, 0) AS n_patches, cur.set_code
FROM ids LEFT JOIN l USING (id) LEFT JOIN p USING (id) LEFT JOIN cur USING (id)"""

ID_CROSSWALK = STABLE + """,
x AS (
  SELECT uuid, id AS feed_id, coalesce(face.oracle_id, oracle_id) AS oracle_id,
         CAST(market_product_id AS VARCHAR) AS market_product_ref, CAST(eu_market_id AS VARCHAR) AS mcm_id,
         CAST(mtgo_id AS VARCHAR) AS mtgo_id,
         CASE WHEN len(multiverse_ids) > 0
              THEN CAST(multiverse_ids[least(face_id, len(multiverse_ids) - 1) + 1] AS VARCHAR) END AS multiverse_id
  FROM stable)
SELECT DISTINCT id_type, external_id, uuid FROM (
  UNPIVOT x ON feed_id, oracle_id, market_product_ref, mcm_id, mtgo_id, multiverse_id
  INTO NAME id_type VALUE external_id)
WHERE external_id IS NOT NULL"""

_LINK = "'https://links.example/links/' || substr(sha256({}), 1, 16)"

PURCHASE_LINKS = STABLE + f"""
SELECT uuid, {_LINK.format("CAST(market_product_id AS VARCHAR) || uuid")} AS market,
       {_LINK.format("CAST(eu_market_id AS VARCHAR) || uuid || 'mcm'")} AS eu_market
FROM stable"""

REDIRECT_MAP = STABLE + f""",
links AS (
  SELECT market_product_id, eu_market_id,
         {_LINK.format("CAST(market_product_id AS VARCHAR) || uuid")} AS market,
         {_LINK.format("CAST(eu_market_id AS VARCHAR) || uuid || 'mcm'")} AS eu_market
  FROM stable),
r AS (
  SELECT right(l.market, 16) AS hash, v.url FROM links l JOIN vendor_catalog v ON v.product_id = l.market_product_id
  WHERE l.market IS NOT NULL
  UNION ALL
  SELECT right(eu_market, 16), 'https://market.example/product/' || CAST(eu_market_id AS VARCHAR) FROM links
  WHERE eu_market IS NOT NULL)
SELECT hash, min(url) AS url FROM r WHERE url IS NOT NULL GROUP BY hash"""

# Latest patch per (item, known field); string fields and the tag list patched by mode.
_PATCH = """max_by(struct_pack(mode := mode, v := value_json), patched_at) FILTER (WHERE field = '{f}')"""

APPLY_FIELD_PATCHES = CURRENT + f""",
p AS (
  SELECT target_id,
    {_PATCH.format(f="watermark")} AS pw, {_PATCH.format(f="artist")} AS pa, {_PATCH.format(f="promo_types")} AS pp
  FROM field_patches WHERE field IN ('watermark', 'artist', 'promo_types') GROUP BY target_id),
j AS (
  SELECT c.id, c.watermark, c.artist, c.promo_types, p.pw, p.pa, p.pp,
         json_extract_string(p.pw.v, '$') AS vw, json_extract_string(p.pa.v, '$') AS va,
         CAST(json_extract(p.pp.v, '$') AS VARCHAR[]) AS vp
  FROM cur c LEFT JOIN p ON p.target_id = c.id)
SELECT id,
""" + ",\n".join(f"""  CASE WHEN {p} IS NULL THEN {c} WHEN {p}.mode = 'replace' THEN {v}
       WHEN {p}.mode = 'replace_if_not_null' THEN coalesce({v}, {c})
       WHEN {p}.mode = 'replace_sentinel' THEN CASE WHEN {c} IS NULL OR {c} = 'set' THEN {v} ELSE {c} END
       ELSE {c} END AS {c}""" for p, v, c in (("pw", "vw", "watermark"), ("pa", "va", "artist"))) + """,
  CASE WHEN pp IS NULL THEN promo_types WHEN pp.mode = 'replace' THEN vp
       WHEN pp.mode = 'replace_if_not_null' THEN coalesce(vp, promo_types)
       WHEN pp.mode = 'replace_sentinel' THEN CASE WHEN promo_types IS NULL THEN vp ELSE promo_types END
       WHEN pp.mode = 'union' THEN coalesce(promo_types, []) ||
            list_filter(coalesce(vp, []), lambda x, i: list_position(coalesce(vp, []), x) = i
                        AND NOT list_contains(coalesce(promo_types, []), x))
       ELSE promo_types END AS promo_types
FROM j"""

REFERENCE_SQL = {
}


