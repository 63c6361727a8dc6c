"""DuckDB SQL stating what some shaping and feed jobs return, over views named after the landed tables."""

from __future__ import annotations

from cardfolio.operators.shaping import camel
from cardfolio.plans.sql_common import CURRENT

# Top-level columns of the landed item feed, in table order.
FEED_COLUMNS = (
    "id", "oracle_id", "name", "lang", "set_code", "collector_number", "released_at", "layout", "rarity", "type_line",
    "oracle_text", "mana_cost", "cmc", "power", "toughness", "colors", "color_identity", "finishes", "games",
    "keywords", "promo_types", "frame_effects", "multiverse_ids", "market_product_id", "eu_market_id", "mtgo_id",
    "illustration_id", "artist", "border_color", "frame", "booster", "printed_name", "watermark", "legalities",
    "all_parts", "card_faces", "updated_at",
)

# Current item feed: usable rows (a name after trimming, a language), latest version per id.
CURRENT_CARD_FEED = """WITH u AS (
  SELECT * FROM card_feed WHERE name IS NOT NULL AND trim(name) <> '' AND lang IS NOT NULL),
c AS (SELECT *, count(DISTINCT updated_at) OVER (PARTITION BY id) AS n_versions FROM u
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
SELECT id, trim(name) AS name, lang, upper(set_code) AS set_code, collector_number, layout, updated_at, n_versions
FROM c"""

CAMEL_CASE_COLUMNS = "SELECT " + ", ".join(f'{c} AS "{camel(c)}"' for c in FEED_COLUMNS) + " FROM card_feed"

CONFORM_OUTPUT_PROFILE = """SELECT artist, border_color AS "borderColor", colors, CAST(NULL AS VARCHAR) AS "faceName",
  CAST(NULL AS VARCHAR) AS "flavorName", frame, id, lang AS language, cmc AS "manaValue", name,
  collector_number AS number, set_code AS "setCode"
FROM card_feed"""

# Required columns: id, name, set_code, cmc (numeric), legalities (struct), rarity, artist_id (absent from the feed).
_REQUIRED = ("id", "name", "set_code", "cmc", "legalities", "rarity", "artist_id")
SCHEMA_CONTRACT_REPORT = ("SELECT * FROM (VALUES ('artist_id', 'missing', 0), "
                          + ", ".join(f"('{c}', 'extra', 0)" for c in FEED_COLUMNS if c not in _REQUIRED)
                          + """) t("column", issue, n)
UNION ALL
SELECT 'name', 'rejected_rows', count(*) FILTER (WHERE name IS NULL OR trim(name) = '') FROM card_feed""")

FORMATS = ("standard", "pioneer", "modern", "legacy", "vintage", "commander", "pauper")


def _object(pairs: list[tuple[str, str]]) -> str:
    """A compact JSON object text of (key, JSON value text) pairs, leaving out pairs whose value is null."""
    items = ", ".join(f"""CASE WHEN ({v}) IS NOT NULL THEN '"{k}":' || ({v}) END""" for k, v in pairs)
    return f"('{{' || array_to_string(list_filter([{items}], lambda x: x IS NOT NULL), ',') || '}}')"


def _status(f: str) -> str:
    v = f"legalities.{f}"
    return (f"CASE WHEN {v} IS NULL OR {v} = 'not_legal' OR coalesce(r.set_type = 'memorabilia', false) THEN NULL "
            f"ELSE to_json(upper(substr({v}, 1, 1)) || substr({v}, 2)) END")


CLEAN_FOR_OUTPUT = CURRENT + """,
r AS (SELECT upper(set_code) AS code, set_type FROM release_sets)
SELECT c.id, """ + _object([
    ("colors", "to_json(list_sort(c.colors))"),
    ("finishes", "to_json(list_sort(c.finishes))"),
    ("isFunny", "CASE WHEN r.set_type = 'funny' THEN 'true' END"),
    ("legalities", _object([(f, _status(f)) for f in sorted(FORMATS)])),
    ("name", "to_json(nullif(c.name, ''))"),
    ("number", "to_json(nullif(c.collector_number, ''))"),
    ("promoTypes", "CASE WHEN len(c.promo_types) > 0 THEN to_json(c.promo_types) END"),
    ("setCode", "to_json(nullif(upper(c.set_code), ''))"),
    ("watermark", "to_json(nullif(c.watermark, ''))"),
]) + """ AS record_json
FROM cur c LEFT JOIN r ON r.code = upper(c.set_code)"""

_PART_FIELDS = ("id", "component", "name", "type_line")

FLAT_SINK_VALUES = CURRENT + """
SELECT id, array_to_string(colors, ', ') AS colors,
  CASE WHEN legalities IS NOT NULL THEN """ + _object([(f, f"to_json(legalities.{f})") for f in FORMATS]) + """ END
    AS legalities,
  CASE WHEN all_parts IS NOT NULL THEN '[' || array_to_string(list_transform(all_parts, lambda p: """ + _object(
    [(f, f"to_json(p.{f})") for f in _PART_FIELDS]) + """), ',') || ']' END AS all_parts
FROM cur"""

# One CSV per non-empty table: current items (flat values) and de-duplicated rulings.
WRITE_CSV_TABLES = CURRENT + """
SELECT 'cards' AS table_name, count(*) AS n_rows FROM cur
UNION ALL
SELECT 'rulings', count(*) FROM (SELECT DISTINCT oracle_id, published_at, trim(comment), source FROM card_rulings)"""

# One document per upper-cased release, holding every current item of it.
WRITE_SET_DOCUMENTS = CURRENT + """
SELECT upper(set_code) AS set_code, count(*) AS n_cards FROM cur GROUP BY 1"""

_PROSE = r"The (supertypes|card types|artifact types) are ([^.]*)\."

# Terms of list sentences: split on ', and ', ', ' or ' and ', parentheticals removed, each word capitalised.
PROSE_LISTS = f"""WITH m AS (
  SELECT doc_id, unnest(regexp_extract_all(text, '{_PROSE}', 0)) AS s FROM documents),
p AS (
  SELECT doc_id, regexp_extract(s, '{_PROSE}', 1) AS lead,
         unnest(regexp_split_to_array(regexp_extract(s, '{_PROSE}', 2), ', and |, | and ')) AS t FROM m),
c AS (SELECT doc_id, lead, trim(regexp_replace(t, '\\([^)]*\\)', '', 'g')) AS term FROM p)
SELECT DISTINCT doc_id, lead,
  array_to_string(list_transform(string_split(term, ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS term
FROM c WHERE term <> ''"""

REFERENCE_SQL = {
    "current_card_feed": CURRENT_CARD_FEED,
    "camel_case_columns": CAMEL_CASE_COLUMNS,
    "conform_output_profile": CONFORM_OUTPUT_PROFILE,
    "schema_contract_report": SCHEMA_CONTRACT_REPORT,
    "clean_for_output": CLEAN_FOR_OUTPUT,
    "flat_sink_values": FLAT_SINK_VALUES,
    "write_csv_tables": WRITE_CSV_TABLES,
    "write_set_documents": WRITE_SET_DOCUMENTS,
    "prose_lists": PROSE_LISTS,
}
