"""DuckDB SQL stating what the relationship jobs return, over views named after the landed tables."""

from __future__ import annotations

from cardfolio.plans.sql_common import CURRENT, PARTS, STABLE, uuid5

_FACE_NAME_LAYOUTS = "('split','transform','modal_dfc','adventure','flip','aftermath','meld','reversible_card')"

# Natural collector order: digits as a number (100000 if none), pure numbers first, fewer digits, side, text.
_DIGITS = "regexp_replace(collector_number, '[^0-9]', '', 'g')"
_NATURAL = (f"coalesce(TRY_CAST(nullif({_DIGITS}, '') AS DECIMAL(38, 0)), 100000), "
            "CASE WHEN regexp_full_match(collector_number, '[0-9]+') THEN 0 ELSE 1 END, "
            f"length({_DIGITS}), side NULLS FIRST, collector_number")

COLLECTOR_ORDER = PARTS + f"""
SELECT upper(set_code) AS set_code, id, face_id,
       dense_rank() OVER (PARTITION BY upper(set_code) ORDER BY {_NATURAL}, id) AS rank
FROM parts"""

# Stable parts of the default-language rows.
_DEFAULT_STABLE = STABLE + """,
dl AS (
  SELECT id FROM cur
  QUALIFY max(CASE WHEN lang = 'en' THEN 1 ELSE 0 END) OVER (PARTITION BY upper(set_code), collector_number,
      coalesce(oracle_id, chr(0) || id)) = 0 OR lang = 'en'),
ds AS (SELECT * FROM stable WHERE id IN (SELECT id FROM dl)),
v AS (
  SELECT ds.*,
    coalesce(list(g.uuid ORDER BY
        coalesce(TRY_CAST(nullif(regexp_extract(g.collector_number, '^.*-([0-9]+)', 1), '') AS BIGINT),
                 TRY_CAST(nullif(regexp_extract(g.collector_number, '([0-9]+)', 1), '') AS BIGINT), 999999),
        g.collector_number, g.uuid) FILTER (WHERE g.id <> ds.id), []::VARCHAR[]) AS variations
  FROM ds JOIN ds g
    ON upper(g.set_code) = upper(ds.set_code)
   AND split_part(g.name, ' (', 1) IS NOT DISTINCT FROM split_part(ds.name, ' (', 1)
   AND (CASE WHEN g.layout IN """ + _FACE_NAME_LAYOUTS + """ THEN g.face.name END)
       IS NOT DISTINCT FROM (CASE WHEN ds.layout IN """ + _FACE_NAME_LAYOUTS + """ THEN ds.face.name END)
  GROUP BY ALL)"""

VARIATIONS = _DEFAULT_STABLE + """
SELECT uuid, variations FROM v"""

ALTERNATIVE_FLAGS = _DEFAULT_STABLE + f"""
SELECT uuid,
  CASE WHEN starts_with(name, 'A-') THEN true
       WHEN row_number() OVER (PARTITION BY upper(set_code), name, border_color, frame, frame_effects, side
                               ORDER BY {_NATURAL}, id, face_id) > 1
            AND len(variations) > 0 AND NOT coalesce(starts_with(type_line, 'Basic Land'), false) THEN true
  END AS is_alternative
FROM v"""

REBALANCED_LINKS = """WITH cur AS (
  SELECT * FROM card_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
dl AS (
  SELECT * FROM cur
  QUALIFY max(CASE WHEN lang = 'en' THEN 1 ELSE 0 END) OVER (PARTITION BY upper(set_code), collector_number,
      coalesce(oracle_id, chr(0) || id)) = 0 OR lang = 'en')
SELECT DISTINCT r.id AS revision_id, o.id AS original_id, upper(r.set_code) AS set_code
FROM dl r JOIN dl o ON upper(o.set_code) = upper(r.set_code) AND o.name = substr(r.name, 3)
WHERE starts_with(r.name, 'A-')"""

FOREIGN_DATA = """WITH cur AS (
  SELECT * FROM card_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
codes AS (SELECT code, min(language) AS language FROM language_codes GROUP BY code),
lab AS (SELECT c.*, coalesce(l.language, c.lang) AS language FROM cur c LEFT JOIN codes l ON l.code = c.lang),
tr AS (
  SELECT upper(set_code) AS s, collector_number, id AS fid, language, lang, printed_name FROM lab
  WHERE lang <> 'en' AND printed_name IS NOT NULL AND NOT regexp_matches(collector_number, '[sd†]$')
  QUALIFY row_number() OVER (PARTITION BY upper(set_code), collector_number, language ORDER BY id) = 1)
SELECT e.id, tr.language, tr.printed_name AS name, """ + uuid5("tr.fid || 'a_' || tr.lang") + """ AS foreign_uuid
FROM lab e JOIN tr ON upper(e.set_code) = tr.s AND e.collector_number = tr.collector_number
WHERE e.lang = 'en'"""

# Parts of composite items with their result, and back; neighbours by collector number first.
COMPOSITE_LINKS = CURRENT + """,
x AS (SELECT id, upper(set_code) AS s, lang, trim(name) AS name, all_parts,
             try_cast(regexp_extract(collector_number, '^[0-9]+') AS BIGINT) AS n FROM cur),
p AS (SELECT DISTINCT id, s, lang, n, name AS own, trim(e.name) AS into
      FROM (SELECT *, unnest(all_parts) AS e FROM x) WHERE e.component = 'meld_result'),
pairs AS (SELECT p.id AS part, r.id AS result, coalesce(abs(p.n - r.n) <= 1, false) AS near
          FROM p JOIN x r ON p.s = r.s AND p.lang = r.lang AND p.into = r.name WHERE p.own IS DISTINCT FROM p.into)
SELECT part AS id, 'part' AS role, [coalesce(min(result) FILTER (WHERE near), min(result))] AS other_ids FROM pairs GROUP BY part
UNION ALL
SELECT result, 'result', CASE WHEN count(DISTINCT part) FILTER (WHERE near) >= 2
  THEN list_sort(list(DISTINCT part) FILTER (WHERE near)) ELSE list_sort(list(DISTINCT part)) END FROM pairs GROUP BY result"""

REFERENCE_SQL = {
    "composite_links": COMPOSITE_LINKS,
    "collector_order": COLLECTOR_ORDER,
    "variations": VARIATIONS,
    "alternative_flags": ALTERNATIVE_FLAGS,
    "rebalanced_links": REBALANCED_LINKS,
    "foreign_data": FOREIGN_DATA,
}
