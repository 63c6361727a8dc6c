"""DuckDB SQL stating what the sealed-product jobs return, over views named after the landed tables."""

from __future__ import annotations

from cardfolio import rules
from cardfolio.plans.sql_common import CURRENT, printing_uuid, uuid5

SEALED_CONTENTS_BY_TYPE = """WITH p AS (SELECT DISTINCT set_code, trim(product_name) AS product_name FROM sealed_products),
c AS (SELECT set_code, trim(product_name) AS product_name, content_type, count FROM sealed_contents)
SELECT p.set_code, p.product_name,
""" + ",\n".join(f"  count(c.content_type) FILTER (WHERE c.content_type = '{t}') AS n_{t}"
                 for t in ("card", "pack", "deck", "sealed", "variable", "other")) + """,
  coalesce(sum(c.count) FILTER (WHERE c.content_type = 'card'), 0) AS card_count
FROM p LEFT JOIN c USING (set_code, product_name)
GROUP BY p.set_code, p.product_name"""

# Content lines resolved: cards through the best matching current row, products by release and trimmed name.
_RESOLVED = CURRENT + f""",
cards AS (
  SELECT k.ref_set, k.ref_number, k.ref_name, {printing_uuid("c.id")} AS card_uuid
  FROM (SELECT DISTINCT ref_set, ref_number, ref_name FROM sealed_contents WHERE content_type = 'card') k
  JOIN (SELECT * FROM cur QUALIFY row_number() OVER (PARTITION BY upper(set_code), collector_number
                                                     ORDER BY CASE WHEN lang = 'en' THEN 0 ELSE 1 END, id) = 1) c
    ON upper(c.set_code) = k.ref_set AND c.collector_number = k.ref_number AND contains(c.name, k.ref_name)),
prods AS (SELECT DISTINCT set_code, trim(product_name) AS name FROM sealed_products),
resolved AS (
  SELECT s.set_code, s.product_name, s.content_type, s.ref_set, s.ref_name,
    CASE s.content_type WHEN 'card' THEN k.card_uuid 
      WHEN 'sealed' THEN CASE WHEN EXISTS (SELECT 1 FROM prods p WHERE p.set_code = s.ref_set AND p.name = trim(s.ref_name))
                              THEN {uuid5("trim(s.ref_name)")} END END AS uuid,
    CASE s.content_type
      WHEN 'card' THEN CASE WHEN k.card_uuid IS NOT NULL THEN 'ok' ELSE 'unresolved' END
      WHEN 'sealed' THEN CASE WHEN s.ref_set = s.set_code AND trim(s.ref_name) = trim(s.product_name) THEN 'self'
                              WHEN EXISTS (SELECT 1 FROM prods p WHERE p.set_code = s.ref_set AND p.name = trim(s.ref_name))
                              THEN 'ok' ELSE 'unresolved' END
    END AS status
  FROM sealed_contents s
  LEFT JOIN cards k ON s.content_type = 'card' AND k.ref_set = s.ref_set AND k.ref_number = s.ref_number
                   AND k.ref_name = s.ref_name)"""

SEALED_COMPONENT_RESOLUTION = _RESOLVED + """
SELECT set_code, product_name, content_type, ref_name, uuid, status FROM resolved"""

_CLOSURE = _RESOLVED + """,
pp AS (
  SELECT set_code AS ss, trim(product_name) AS sn, ref_set AS ds, trim(ref_name) AS dn
  FROM resolved WHERE content_type = 'sealed' AND status = 'ok'
  UNION
  SELECT o.ss, o.sn, o.ds, o.dn FROM (
    SELECT v.set_code AS ss, trim(v.product_name) AS sn, e.ref_set AS ds, trim(e.ref_name) AS dn, e.content_type AS t
    FROM (SELECT set_code, product_name, unnest(options) AS opt FROM sealed_contents WHERE content_type = 'variable') v,
         LATERAL (SELECT unnest(v.opt.contents, recursive := true)) e) o
  WHERE o.t = 'sealed' AND EXISTS (SELECT 1 FROM prods p WHERE p.set_code = o.ds AND p.name = o.dn)),
pc AS (SELECT DISTINCT set_code AS ss, trim(product_name) AS sn, uuid FROM resolved
       WHERE content_type = 'card' AND status = 'ok'),
reach AS (
  WITH RECURSIVE r(ss, sn, ds, dn) AS (
    SELECT ss, sn, ss, sn FROM (SELECT ss, sn FROM pp UNION SELECT ss, sn FROM pc)
    UNION
    SELECT r.ss, r.sn, pp.ds, pp.dn FROM r JOIN pp ON pp.ss = r.ds AND pp.sn = r.dn)
  SELECT * FROM r),
closure AS (
  SELECT DISTINCT r.ss AS set_code, r.sn AS product_name, pc.uuid FROM reach r JOIN pc ON pc.ss = r.ds AND pc.sn = r.dn)"""

SEALED_CARD_CLOSURE = _CLOSURE + """
SELECT * FROM closure"""

PRODUCTS_CONTAINING_CARD = _CLOSURE + """
SELECT uuid, list_sort(list_distinct(list(set_code || '/' || product_name))) AS products FROM closure GROUP BY uuid"""

SOURCE_PRODUCTS = CURRENT + f""",
catalog AS (SELECT {printing_uuid("id")} AS uuid, upper(set_code) AS release, coalesce(finishes, ['nonfoil']) AS finishes FROM cur),
numbered AS (SELECT * FROM cur QUALIFY row_number() OVER (
  PARTITION BY upper(set_code), collector_number ORDER BY CASE WHEN lang = 'en' THEN 0 ELSE 1 END, id) = 1),
entries AS (
  SELECT upper(set_code) AS s, trim(product_name) AS p, content_type AS t, upper(ref_set) AS rs, ref_name AS rn,
    ref_number AS num, ref_code AS code, coalesce(foil, false) AS foil FROM sealed_contents WHERE content_type <> 'variable'
  UNION ALL
  SELECT s, p, c.content_type, upper(c.ref_set), c.ref_name, c.ref_number, c.ref_name, false
  FROM (SELECT s, p, unnest(o.contents) AS c FROM (
    SELECT upper(set_code) AS s, trim(product_name) AS p, unnest(options) AS o FROM sealed_contents WHERE content_type = 'variable'))),
docs AS (SELECT upper(set_code) AS rs, booster_json::JSON AS j FROM release_sets WHERE booster_json IS NOT NULL),
boosters AS (SELECT rs, k AS code, j -> k AS b FROM (SELECT *, unnest(json_keys(j)) AS k FROM docs)),
used AS (SELECT DISTINCT rs, code, unnest(json_keys(l -> 'contents')) AS sheet
         FROM (SELECT rs, code, unnest((b -> 'boosters')::JSON[]) AS l FROM boosters)),
sheets AS (SELECT rs, code, sheet, b -> 'sheets' -> sheet AS d, list_transform((b -> 'sourceSetCodes')::VARCHAR[], lambda x: upper(x)) AS src
           FROM boosters JOIN used USING (rs, code)),
packed AS (SELECT *, unnest(json_keys(d -> 'cards')) AS uuid FROM sheets),
pack_cards AS (
  SELECT rs, code, p.uuid, CASE WHEN NOT coalesce((d ->> 'foil')::BOOLEAN, false) OR release IS NULL THEN 'nonfoil'
    WHEN list_contains(finishes, 'etched') AND (contains(lower(sheet), 'etched') OR len(finishes) = 1) THEN 'etched'
    WHEN list_contains(finishes, 'foil') THEN 'foil' ELSE 'nonfoil' END AS finish
  FROM packed p LEFT JOIN catalog c ON c.uuid = p.uuid AND list_contains(p.src, c.release)),
listed AS (
  SELECT upper(set_code) AS rs, deck_name AS rn, list_transform(source_set_codes, lambda x: upper(x)) AS src,
    unnest(""" + " || ".join(f"coalesce({board}, [])" for board in rules.DECK_BOARDS) + """) AS e FROM deck_lists),
deck_cards AS (
  SELECT rs, rn, e.uuid AS uuid, CASE WHEN e.is_etched AND list_contains(finishes, 'etched') THEN 'etched'
    WHEN e.is_foil AND list_contains(finishes, 'foil') THEN 'foil' ELSE 'nonfoil' END AS finish
  FROM listed d LEFT JOIN catalog c ON c.uuid = d.e.uuid AND list_contains(d.src, c.release) WHERE e.uuid IS NOT NULL),
""" + f"""leaves AS (
  SELECT s, p, {printing_uuid("n.id")} AS uuid, if(foil, 'foil', 'nonfoil') AS finish
  FROM entries JOIN numbered n ON upper(n.set_code) = rs AND n.collector_number = num AND contains(n.name, rn) WHERE t = 'card'
  UNION SELECT s, p, uuid, finish FROM entries JOIN pack_cards USING (rs, code) WHERE t = 'pack'
  UNION SELECT s, p, uuid, finish FROM entries JOIN deck_cards USING (rs, rn) WHERE t = 'deck'),
nested AS (
  SELECT DISTINCT s, p, rs, trim(rn) AS rp FROM entries WHERE t = 'sealed'
    AND (rs, trim(rn)) IN (SELECT (upper(set_code), trim(product_name)) FROM sealed_products)),
reach AS (
  WITH RECURSIVE r(s, p, rs, rp) AS (
    SELECT DISTINCT s, p, s, p FROM entries UNION SELECT r.s, r.p, n.rs, n.rp FROM r JOIN nested n ON n.s = r.rs AND n.p = r.rp)
  SELECT * FROM r)
SELECT uuid, finish, list_sort(list_distinct(list(r.s || '/' || r.p))) AS products
FROM reach r JOIN leaves l ON l.s = r.rs AND l.p = r.rp
WHERE (r.s, r.p) IN (SELECT (upper(set_code), trim(product_name)) FROM sealed_products) GROUP BY uuid, finish"""

REFERENCE_SQL = {
}
