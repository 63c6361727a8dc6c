"""Reference SQL (DuckDB) for the item jobs in :mod:`cardfolio.plans.items`."""

from __future__ import annotations

from cardfolio.plans.sql_common import CURRENT, PARTS, STABLE, uuid5

EXPLODE_CARD_FACES = PARTS + f"""
SELECT id, face_id, side, face.name AS face_name, {uuid5("id || coalesce(side, 'a')")} AS uuid FROM parts"""

STABLE_UUIDS = STABLE + """
SELECT id, face_id, side, uuid FROM stable"""

_FACE_COLORS = ("list_filter(['W','U','B','R','G'], lambda x: contains(coalesce(face.mana_cost, ''), x))")

FACE_FIELDS = PARTS + f"""
SELECT id, face_id,
  CASE WHEN layout IN ('split','transform','modal_dfc','adventure','flip','aftermath','meld','reversible_card')
       THEN face.name END AS face_name,
  coalesce(face.mana_cost, mana_cost) AS mana_cost,
  coalesce(face.type_line, type_line) AS type_line,
  coalesce(face.oracle_text, oracle_text) AS oracle_text,
  coalesce(face.watermark, watermark) AS watermark,
  CASE WHEN face IS NOT NULL THEN face.power ELSE power END AS power,
  CASE WHEN face IS NOT NULL THEN face.toughness ELSE toughness END AS toughness,
  CASE WHEN layout = 'adventure' AND face_id = 1 AND coalesce(contains(type_line, 'Land'), false) THEN []::VARCHAR[]
       WHEN layout IN ('split','aftermath') OR (layout = 'adventure' AND face_id = 1) THEN {_FACE_COLORS}
       ELSE coalesce(face.colors, colors) END AS colors
FROM parts"""

FACE_WATERMARK_PROPAGATION = PARTS + """
SELECT id, face_id,
  CASE WHEN coalesce(len(card_faces), 0) > 0 THEN coalesce(card_faces[1].watermark, watermark) ELSE watermark END AS watermark,
  CASE WHEN layout = 'split' AND coalesce(len(card_faces), 0) > 1
            AND coalesce(starts_with(coalesce(card_faces[2].oracle_text, oracle_text), 'Aftermath'), false)
       THEN 'aftermath' ELSE layout END AS layout
FROM parts"""

_SCORE = """list_sum(list_transform(regexp_extract_all(coalesce({cost}, ''), '\\{{([^}}]*)\\}}', 1), lambda s:
    CASE WHEN regexp_matches(s, '^[0-9]+$') THEN CAST(s AS DOUBLE)
         WHEN s IN ('X','Y','Z') THEN 0.0
         WHEN starts_with(s, 'H') THEN 0.5
         WHEN regexp_matches(s, '^[0-9]+/') THEN CAST(regexp_extract(s, '^([0-9]+)/', 1) AS DOUBLE)
         ELSE 1.0 END))"""

MANA_VALUE = PARTS + f"""
SELECT id, face_id, coalesce({_SCORE.format(cost="coalesce(face.mana_cost, mana_cost)")}, 0.0) AS face_mana_value,
  CASE WHEN layout IN ('modal_dfc','reversible_card')
       THEN coalesce({_SCORE.format(cost="coalesce(face.mana_cost, mana_cost)")}, 0.0) ELSE cmc END AS mana_value
FROM parts"""

COST_COLORS = PARTS + """
SELECT id, face_id, list_filter(['W','U','B','R','G'], lambda x: contains(coalesce(coalesce(face.mana_cost, mana_cost), ''), x)) AS colors
FROM parts"""

LOYALTY_TEXT_BRACKETS = PARTS + """
SELECT id, face_id,
  array_to_string(list_transform(string_split(coalesce(face.oracle_text, oracle_text), chr(10)),
     lambda l: regexp_replace(l, '^([+−-]([0-9]+|X)):', '[\\1]:')), chr(10)) AS text
FROM parts"""

FACE_KEYWORDS = PARTS + """
SELECT id, face_id,
  CASE WHEN coalesce(face.oracle_text, oracle_text) IS NULL THEN []::VARCHAR[]
       ELSE list_filter(coalesce(keywords, []::VARCHAR[]), lambda k: contains(lower(coalesce(face.oracle_text, oracle_text)), lower(k))) END AS keywords
FROM parts"""

IDENTIFIER_STRUCT = PARTS + """
SELECT id, face_id, id AS feed_id, coalesce(face.oracle_id, oracle_id) AS oracle_id,
  coalesce(face.illustration_id, illustration_id) AS illustration_id,
  CAST(market_product_id AS VARCHAR) AS market_product_ref, CAST(eu_market_id AS VARCHAR) AS mcm_id,
  CAST(mtgo_id AS VARCHAR) AS mtgo_id,
  CASE WHEN coalesce(len(multiverse_ids), 0) > 0 THEN CAST(multiverse_ids[least(face_id, len(multiverse_ids) - 1) + 1] AS VARCHAR) END AS multiverse_id
FROM parts"""

LEGACY_STYLE_IDS = PARTS + f"""
SELECT id, face_id, {uuid5(
    "CASE WHEN coalesce(contains(type_line, 'Token') OR contains(type_line, 'Card'), false) THEN "
    "coalesce(coalesce(face.name, name), '') || coalesce(array_to_string(colors, ''), '') || coalesce(power, '') || "
    "coalesce(toughness, '') || coalesce(side, '') || coalesce(substr(set_code, 2), '') || coalesce(id, '') "
    "ELSE 'sf' || coalesce(id, '') || coalesce(coalesce(face.name, name), '') END")} AS v4_id
FROM parts"""

_FOLD = ("translate(replace(replace(replace(name, 'Æ', 'AE'), 'æ', 'ae'), 'ß', 'ss'), "
         "'áàâäãåéèêëíìîïóòôöõúùûüñçÁÀÂÄÃÅÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÑÇ', 'aaaaaaeeeeiiiiooooouuuuncAAAAAAEEEEIIIIOOOOOUUUUNC')")

ASCII_NAMES = CURRENT + f"""
SELECT id, name, CASE WHEN name IS NOT NULL AND {_FOLD} <> name THEN {_FOLD} END AS ascii_name FROM cur"""

AVAILABILITY = CURRENT + """
SELECT id, list_sort(list_distinct(list_filter(
   coalesce(games, []::VARCHAR[]) || (CASE WHEN mtgo_id IS NOT NULL THEN ['mtgo'] ELSE []::VARCHAR[] END)
   || (CASE WHEN coalesce(len(multiverse_ids), 0) > 0 THEN ['paper'] ELSE []::VARCHAR[] END), lambda x: x IS NOT NULL))) AS availability
FROM cur"""

_RANK_FINISH = "CASE x WHEN 'nonfoil' THEN 0 WHEN 'foil' THEN 1 WHEN 'etched' THEN 2 WHEN 'signed' THEN 3 ELSE 4 END"
_RANK_COLOR = "CASE x WHEN 'W' THEN 0 WHEN 'U' THEN 1 WHEN 'B' THEN 2 WHEN 'R' THEN 3 WHEN 'G' THEN 4 ELSE 5 END"

FINISH_ORDER = CURRENT + f"""
SELECT id,
  CASE WHEN finishes IS NULL THEN NULL ELSE
    list_transform(list_sort(list_transform(finishes, lambda x: {{'r': {_RANK_FINISH}, 'v': x}})), lambda s: s.v) END AS finishes,
  list_transform(list_sort(list_transform(coalesce(color_identity, []::VARCHAR[]), lambda x: {{'r': {_RANK_COLOR}, 'v': x}})), lambda s: s.v) AS color_identity
FROM cur"""

TYPE_LINE_PARTS = CURRENT + """,
t AS (
  SELECT id, coalesce(type_line, 'Card') AS tl FROM cur
),
h AS (
  SELECT id,
    CASE WHEN strpos(tl, ' — ') > 0 THEN substr(tl, 1, strpos(tl, ' — ') - 1) ELSE tl END AS lft,
    CASE WHEN strpos(tl, ' — ') > 0 THEN substr(tl, strpos(tl, ' — ') + 3) END AS rgt
  FROM t
)
SELECT id,
  list_filter(string_split(lft, ' '), lambda w: w IN ('Basic','Host','Legendary','Ongoing','Snow','World')) AS supertypes,
  list_filter(string_split(lft, ' '), lambda w: w NOT IN ('Basic','Host','Legendary','Ongoing','Snow','World')) AS types,
  CASE WHEN rgt IS NULL THEN []::VARCHAR[]
       WHEN starts_with(lft, 'Plane') THEN [trim(rgt)]
       ELSE list_transform(string_split(replace(trim(rgt), 'Time Lord', 'Time' || chr(1) || 'Lord'), ' '), lambda w: replace(w, chr(1), ' ')) END AS subtypes
FROM h"""

PROMO_TAGS = CURRENT + """,
t AS (
  SELECT id, collector_number, booster, coalesce(promo_types, []::VARCHAR[]) AS tags FROM cur
),
a AS (
  SELECT id, tags,
    (CASE WHEN booster THEN ['default'] ELSE []::VARCHAR[] END)
    || (CASE WHEN list_has_any(tags, ['starterdeck', 'planeswalkerdeck']) THEN ['deck'] ELSE []::VARCHAR[] END) AS booster_types,
    list_filter(CASE WHEN coalesce(ends_with(collector_number, 'p'), false) AND NOT list_contains(tags, 'planeswalkerstamped')
         THEN tags || ['planeswalkerstamped'] ELSE tags END, lambda x: x IS DISTINCT FROM 'playtest') AS edited
  FROM t
)
SELECT id, CASE WHEN len(edited) > 0 THEN edited END AS promo_types, booster_types FROM a"""

_IS_TOKEN = ("(layout IN ('token','double_faced_token','emblem') OR coalesce(contains(type_line, 'Token'), false) "
             "OR coalesce(type_line IN ('Dungeon','Card'), false))")

SPLIT_CARDS_TOKENS = CURRENT + f"""
SELECT id, CASE WHEN coalesce({_IS_TOKEN}, false) THEN 'token' ELSE 'card' END AS kind FROM cur"""

_LABELED = CURRENT + """,
codes AS (SELECT code, min(language) AS language FROM language_codes GROUP BY code),
lab AS (SELECT c.*, coalesce(l.language, c.lang) AS language FROM cur c LEFT JOIN codes l ON l.code = c.lang)"""

LANGUAGE_LABELS = _LABELED + """
SELECT id, lang, language FROM lab"""

LANGUAGES_PER_RELEASE = _LABELED + """
SELECT upper(set_code) AS set_code, list_sort(list_distinct(list(language) || ['English'])) AS languages FROM lab GROUP BY 1"""

FINISH_SKU_IDS = STABLE + """,
codes AS (SELECT code, min(language) AS language FROM language_codes GROUP BY code),
s AS (SELECT p.*, coalesce(l.language, p.lang) AS language FROM stable p LEFT JOIN codes l ON l.code = p.lang)
SELECT uuid,
""" + ",\n".join(
    f"  CASE WHEN coalesce(list_contains(finishes, '{v}'), false) THEN {uuid5(f"uuid || '_{v}_' || language")} END AS {v}"
    for v in ("nonfoil", "foil", "etched", "signed")) + "\nFROM s"

OTHER_FACE_IDS = STABLE + """,
g AS (SELECT id, list(struct_pack(side := side, face_id := face_id, uuid := uuid) ORDER BY side, face_id) AS ps FROM stable GROUP BY id)
SELECT s.uuid,
  CASE WHEN s.layout = 'token' AND coalesce(len(s.all_parts), 0) > 0 THEN NULL
       ELSE list_transform(list_filter(g.ps, lambda x: x.face_id <> s.face_id), lambda x: x.uuid) END AS other_face_ids
FROM stable s JOIN g USING (id)"""

REVERSE_RELATED = CURRENT + """
SELECT id, coalesce(list_sort(list_distinct(list_filter(list_transform(coalesce(all_parts, []), lambda p: p.name),
   lambda n: n IS NOT NULL AND trim(n) IS DISTINCT FROM trim(name)))), []::VARCHAR[]) AS reverse_related
FROM cur"""

RELATED_TOKENS = CURRENT + f""",
legacy AS (SELECT source_id, min(legacy_uuid) AS legacy_uuid FROM legacy_uuids WHERE coalesce(side, 'a') = 'a' GROUP BY ALL),
idmap AS (SELECT c.id AS tid, coalesce(l.legacy_uuid, {uuid5("c.id || 'a'")}) AS tuuid FROM cur c LEFT JOIN legacy l ON l.source_id = c.id),
refs AS (SELECT id, unnest(list_filter(coalesce(all_parts, []), lambda p: p.component = 'token' AND p.id <> cur.id)).id AS tid FROM cur),
res AS (SELECT r.id, list_sort(list_distinct(list(m.tuuid))) AS token_uuids FROM refs r JOIN idmap m USING (tid) GROUP BY r.id)
SELECT c.id, coalesce(r.token_uuids, []::VARCHAR[]) AS token_uuids FROM cur c LEFT JOIN res r USING (id)"""

_WITH_REL = CURRENT + """,
rel AS (SELECT * FROM release_sets),
cr AS (SELECT c.*, r.set_type AS rel_set_type, r.release_date AS rel_release_date
       FROM cur c LEFT JOIN rel r ON upper(r.set_code) = upper(c.set_code))"""

LEGALITY_STATUSES = _WITH_REL + """,
st AS (
  SELECT id, rel_set_type, unnest([
    {'format': 'standard', 'v': legalities.standard}, {'format': 'pioneer', 'v': legalities.pioneer},
    {'format': 'modern', 'v': legalities.modern}, {'format': 'legacy', 'v': legalities.legacy},
    {'format': 'vintage', 'v': legalities.vintage}, {'format': 'commander', 'v': legalities.commander},
    {'format': 'pauper', 'v': legalities.pauper}]) AS s
  FROM cr WHERE legalities IS NOT NULL
)
SELECT id, s.format AS format,
  CASE WHEN s.v IS NULL OR s.v = 'not_legal' OR coalesce(rel_set_type = 'memorabilia', false) THEN NULL
       ELSE upper(substr(s.v, 1, 1)) || lower(substr(s.v, 2)) END AS status
FROM st"""

RULE_FLAGS = _WITH_REL + """
SELECT id,
  CASE WHEN rel_set_type = 'funny' THEN true END AS is_funny,
  CASE WHEN frame = 'future' THEN true END AS is_timeshifted,
  CASE WHEN released_at IS NOT NULL AND (rel_release_date IS NULL OR released_at <> rel_release_date) THEN released_at END AS original_release_date
FROM cr"""

FORMAT_EXTRACT = CURRENT + """
SELECT upper(set_code) AS set_code, id,
  upper(substr(legalities.modern, 1, 1)) || lower(substr(legalities.modern, 2)) AS status
FROM cur WHERE lower(legalities.modern) IN ('legal', 'restricted') AND name IS NOT NULL AND trim(name) <> ''"""

FULLY_RATED_RELEASES = CURRENT + """,
per AS (
  SELECT upper(set_code) AS code,
    bool_and(coalesce(starts_with(name, 'A-'), false) OR coalesce(lower(legalities.modern) IN ('legal','restricted','banned'), false)) AS ok
  FROM cur GROUP BY 1
)
SELECT r.set_code FROM release_sets r JOIN per p ON p.code = upper(r.set_code)
WHERE r.set_type IN ('expansion','core','draft_innovation','commander','masters') AND p.ok"""

BEST_LANGUAGE_ROW = CURRENT + """
SELECT upper(set_code) AS set_code, collector_number, id, lang FROM cur
QUALIFY row_number() OVER (PARTITION BY upper(set_code), collector_number ORDER BY CASE WHEN lang = 'en' THEN 0 ELSE 1 END, id) = 1"""

_DEFAULT_ROWS = CURRENT + """,
dl AS (
  SELECT * FROM cur
  QUALIFY max(CASE WHEN lang = 'en' THEN 1 ELSE 0 END) OVER (PARTITION BY upper(set_code), collector_number,
      coalesce(oracle_id, chr(0) || id)) = 0 OR lang = 'en'
)"""

DEFAULT_LANGUAGE_ROWS = _DEFAULT_ROWS + """
SELECT id, lang FROM dl"""

PRINTINGS_PER_ENTITY = CURRENT + """
SELECT coalesce(oracle_id, card_faces[1].oracle_id) AS oracle_id, list_sort(list_distinct(list(upper(set_code)))) AS printings
FROM cur WHERE coalesce(oracle_id, card_faces[1].oracle_id) IS NOT NULL GROUP BY 1"""

ALL_ITEMS_INDEX = STABLE + f"""
SELECT uuid, CASE WHEN coalesce({_IS_TOKEN}, false) THEN 'token' ELSE 'card' END AS kind, name,
  CASE WHEN coalesce({_IS_TOKEN}, false) THEN NULL ELSE legalities.modern END AS legality_modern
FROM stable"""

VALUE_ENUMERATIONS = CURRENT + """,
v AS (
  SELECT 'layout' AS field, layout AS value FROM cur UNION ALL
  SELECT 'rarity', rarity FROM cur UNION ALL
  SELECT 'border_color', border_color FROM cur UNION ALL
  SELECT 'frame', frame FROM cur UNION ALL
  SELECT 'finishes', unnest(finishes) FROM cur UNION ALL
  SELECT 'keywords', unnest(keywords) FROM cur UNION ALL
  SELECT 'promo_types', unnest(promo_types) FROM cur UNION ALL
  SELECT 'games', unnest(games) FROM cur UNION ALL
  SELECT 'formats', unnest(['standard','pioneer','modern','legacy','vintage','commander','pauper']) FROM (SELECT 1 FROM cur LIMIT 1)
)
SELECT DISTINCT 'cards' AS category, field, value FROM v WHERE value IS NOT NULL"""

CANONICAL_ENTITIES = _WITH_REL + """,
r AS (
  SELECT *, row_number() OVER (PARTITION BY oracle_id ORDER BY
      coalesce(rel_set_type = 'funny', false), coalesce(border_color = 'gold', false),
      coalesce(len(promo_types), 0) > 0, NOT coalesce(list_contains(games, 'paper'), false),
      legalities.vintage IS NULL, id) AS pr
  FROM cr WHERE oracle_id IS NOT NULL
)
SELECT oracle_id, max(name) FILTER (WHERE pr = 1) AS name,
""" + ",\n".join(
    f"  upper(substr(arg_min(legalities.{f}, pr) FILTER (WHERE legalities.{f} <> 'not_legal'), 1, 1)) || "
    f"lower(substr(arg_min(legalities.{f}, pr) FILTER (WHERE legalities.{f} <> 'not_legal'), 2)) AS {f}"
    for f in ("standard", "modern", "legacy", "vintage", "commander", "pauper")) + """,
  count(DISTINCT upper(set_code)) AS n_printings
FROM r GROUP BY oracle_id"""

ENTITY_TRANSLATIONS = _WITH_REL + """,
labels AS (SELECT code, min(language) AS label FROM language_codes GROUP BY code),
t AS (
  SELECT c.*, coalesce(l.label, c.lang) AS language,
    coalesce(list_transform(c.card_faces, lambda f: f.printed_name), []) AS face_names
  FROM cr c LEFT JOIN labels l ON l.code = c.lang
  WHERE c.oracle_id IS NOT NULL AND c.lang <> 'en' AND regexp_matches(c.printed_name, '\\S'))
SELECT oracle_id, language, printed_name AS name, face_names FROM t WHERE language <> 'English'
QUALIFY row_number() OVER (PARTITION BY oracle_id, language ORDER BY
  len(list_filter(face_names, lambda n: n IS NOT NULL AND regexp_matches(n, '\\S'))) DESC,
  coalesce(rel_set_type = 'funny', false), coalesce(border_color = 'gold', false), coalesce(len(promo_types), 0) > 0,
  NOT coalesce(list_contains(games, 'paper'), false), legalities.vintage IS NULL, id) = 1"""

REFERENCE_SQL = {
    "explode_card_faces": EXPLODE_CARD_FACES,
    "stable_uuids": STABLE_UUIDS,
    "face_fields": FACE_FIELDS,
    "face_watermark_propagation": FACE_WATERMARK_PROPAGATION,
    "mana_value": MANA_VALUE,
    "cost_colors": COST_COLORS,
    "loyalty_text_brackets": LOYALTY_TEXT_BRACKETS,
    "face_keywords": FACE_KEYWORDS,
    "identifier_struct": IDENTIFIER_STRUCT,
    "legacy_style_ids": LEGACY_STYLE_IDS,
    "ascii_names": ASCII_NAMES,
    "availability": AVAILABILITY,
    "finish_order": FINISH_ORDER,
    "type_line_parts": TYPE_LINE_PARTS,
    "promo_tags": PROMO_TAGS,
    "split_cards_tokens": SPLIT_CARDS_TOKENS,
    "language_labels": LANGUAGE_LABELS,
    "languages_per_release": LANGUAGES_PER_RELEASE,
    "finish_sku_ids": FINISH_SKU_IDS,
    "other_face_ids": OTHER_FACE_IDS,
    "reverse_related": REVERSE_RELATED,
    "related_tokens": RELATED_TOKENS,
    "legality_statuses": LEGALITY_STATUSES,
    "rule_flags": RULE_FLAGS,
    "format_extract": FORMAT_EXTRACT,
    "fully_rated_releases": FULLY_RATED_RELEASES,
    "best_language_row": BEST_LANGUAGE_ROW,
    "default_language_rows": DEFAULT_LANGUAGE_ROWS,
    "printings_per_entity": PRINTINGS_PER_ENTITY,
    "all_items_index": ALL_ITEMS_INDEX,
    "value_enumerations": VALUE_ENUMERATIONS,
    "canonical_entities": CANONICAL_ENTITIES,
    "entity_translations": ENTITY_TRANSLATIONS,
}
