"""Reference SQL of the feed checks (DuckDB)."""

from __future__ import annotations

from cardfolio.plans.sql_common import CURRENT


def _outside(values: str, allowed: str) -> str:
    return f"len(list_filter({values}, lambda v: v IS NOT NULL AND NOT list_contains({allowed}, v))) > 0"


# Rows that break each rule of the item model, and those that break any.
ROW_MODEL_REPORT = CURRENT + f""",
b AS (SELECT unnest([
    {{'path': 'name', 'reason': 'required', 'bad': name IS NULL}},
    {{'path': 'cmc', 'reason': 'required', 'bad': cmc IS NULL}},
    {{'path': 'finishes', 'reason': 'required', 'bad': finishes IS NULL}},
    {{'path': 'card_faces.name', 'reason': 'required', 'bad': len(list_filter(card_faces, lambda f: f.name IS NULL)) > 0}},
    {{'path': 'card_faces.mana_cost', 'reason': 'required',
      'bad': len(list_filter(card_faces, lambda f: f.mana_cost IS NULL)) > 0}},
    {{'path': 'all_parts.id', 'reason': 'required', 'bad': len(list_filter(all_parts, lambda p: p.id IS NULL)) > 0}},
    {{'path': 'all_parts.name', 'reason': 'required', 'bad': len(list_filter(all_parts, lambda p: p.name IS NULL)) > 0}},
    {{'path': 'rarity', 'reason': 'allowed', 'bad': rarity NOT IN ('common', 'uncommon', 'rare', 'mythic', 'special', 'bonus')}},
    {{'path': 'border_color', 'reason': 'allowed',
      'bad': border_color NOT IN ('black', 'white', 'borderless', 'silver', 'gold')}},
    {{'path': 'finishes', 'reason': 'allowed', 'bad': {_outside("finishes", "['foil', 'nonfoil', 'etched', 'glossy']")}}},
    {{'path': 'all_parts.component', 'reason': 'allowed', 'bad': {_outside(
        "list_transform(all_parts, lambda p: p.component)", "['token', 'meld_part', 'meld_result', 'combo_piece']")}}},
    {{'path': 'legalities.vintage', 'reason': 'allowed',
      'bad': legalities.vintage NOT IN ('legal', 'not_legal', 'restricted', 'banned')}}]) AS r, id FROM cur),
bad AS (SELECT id, r.path AS path, r.reason AS reason FROM b WHERE r.bad)
SELECT path, reason, count(*) AS n_rows FROM bad GROUP BY ALL
UNION ALL SELECT '*', 'rejected', count(DISTINCT id) FROM bad"""

REFERENCE_SQL = {
    "row_model_report": ROW_MODEL_REPORT,
}
