"""DuckDB SQL stating what the deck and ruling jobs return, over views named after the landed tables."""

from __future__ import annotations

from cardfolio.plans.sql_common import CURRENT, printing_uuid

BOARDS = ("main_board", "side_board", "commander", "display_commander", "tokens", "planes", "schemes")

# One row per deck, board and entry with the entry's 0-based position.
_ENTRIES = "WITH b AS (\n" + "\n  UNION ALL ".join(
    f"SELECT deck_name, '{b}' AS board, {b} AS entries FROM deck_lists" for b in BOARDS) + """),
e AS (
  SELECT deck_name, board, i - 1 AS position, entries[i].uuid AS uuid, entries[i].count AS count,
         entries[i].is_foil AS is_foil, entries[i].is_etched AS is_etched
  FROM b CROSS JOIN LATERAL (SELECT unnest(generate_series(1, coalesce(len(entries), 0))) AS i))"""

DECK_BOARD_ROWS = _ENTRIES + """
SELECT * FROM e"""

DECK_HYDRATION = _ENTRIES + ", " + CURRENT.replace("WITH ", "", 1) + f""",
items AS (SELECT {printing_uuid("id")} AS uuid, name FROM cur)
SELECT e.deck_name, e.board, e.position, e.uuid, i.name, e.count, e.is_foil, e.is_etched
FROM e JOIN items i USING (uuid)"""

DECK_INDEX = r"""SELECT upper(set_code) AS set_code, deck_name, deck_type, release_date,
  array_to_string(list_transform(regexp_extract_all(deck_name, '\p{L}+|\p{N}+'),
                                 lambda x: upper(x[1]) || lower(x[2:])), '') || '_' || upper(set_code) AS file_name,
  row_number() OVER (ORDER BY upper(set_code), deck_name) AS rank
FROM deck_lists"""

NESTED_RULINGS = """SELECT oracle_id,
  row_number() OVER (PARTITION BY oracle_id ORDER BY date ASC NULLS LAST, text, source) - 1 AS position,
  date, text, source
FROM (SELECT DISTINCT oracle_id, published_at AS date, trim(comment) AS text, source FROM card_rulings)"""

REFERENCE_SQL = {
}
