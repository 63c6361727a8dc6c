"""DuckDB SQL stating what the release jobs return, over views named after the landed tables."""

from __future__ import annotations

from cardfolio.plans.sql_common import CURRENT

ACTIVE_SETS_AS_OF = """SELECT DISTINCT set_code FROM release_sets
WHERE coalesce(legal_from, '9999-12-31') <= '2026-11-15' AND '2026-11-15' <= coalesce(legal_until, '9999-12-31')"""

SET_LIST = CURRENT + """,
sizes AS (SELECT upper(set_code) AS code, count(DISTINCT collector_number) AS n FROM cur
          WHERE NOT coalesce(starts_with(name, 'A-'), false) GROUP BY 1)
SELECT r.set_code, trim(r.set_name) AS name, coalesce(s.n, 0) AS total_size,
       coalesce(r.printed_size, s.n, 0) AS base_size, coalesce(r.keyrune_code, r.set_code) AS keyrune,
       coalesce('2026-12-31' < r.release_date, false) AS is_preview
FROM release_sets r LEFT JOIN sizes s ON s.code = upper(r.set_code)
WHERE r.set_type <> 'token'"""

BUILD_SCOPE = """WITH rs AS (SELECT *, upper(set_code) AS code FROM release_sets),
children AS (
  SELECT c.code FROM rs c JOIN rs p ON p.code = upper(c.parent_code) AND c.release_date = p.release_date
  WHERE c.set_type NOT IN ('token', 'memorabilia')),
chosen AS (SELECT code FROM rs UNION SELECT code FROM children)
SELECT code AS set_code FROM chosen WHERE code NOT IN (SELECT 'T' || code FROM rs)"""

BOOSTER_POOLS = CURRENT + """,
m AS (
  SELECT upper(set_code) AS set_code, id,
         CASE rarity WHEN 'common' THEN 'common' WHEN 'uncommon' THEN 'uncommon' WHEN 'rare' THEN 'rare'
                     WHEN 'mythic' THEN 'rare' END AS pool,
         CASE rarity WHEN 'rare' THEN 2 ELSE 1 END AS weight
  FROM cur WHERE booster)
SELECT set_code, pool, id, weight, sum(weight) OVER (PARTITION BY set_code, pool) AS total_weight
FROM m WHERE pool IS NOT NULL"""

# Pools that fill a draft pack: those of the rarities, and the basic lands.
DRAFT_PACK_LAYOUTS = CURRENT + """,
m AS (
  SELECT upper(set_code) AS set_code, if(rarity = 'mythic', 'rare', rarity) AS pool, if(rarity = 'rare', 2, 1) AS weight
  FROM cur WHERE booster AND rarity IN ('common', 'uncommon', 'rare', 'mythic')
  UNION ALL
  SELECT upper(set_code), 'basic_land', 1 FROM cur
  WHERE booster AND list_has_all(string_split(split_part(type_line, ' — ', 1), ' '), ['Basic', 'Land']))
SELECT set_code, pool, CASE pool WHEN 'uncommon' THEN 3 WHEN 'common' THEN 10 ELSE 1 END AS picks,
       count(*) AS n_cards, sum(weight) AS total_weight
FROM m GROUP BY ALL"""

_BOOSTER_TYPE = ('"MAP(VARCHAR, STRUCT(boosters STRUCT(contents MAP(VARCHAR, BIGINT), weight BIGINT)[], '
                 'sheets MAP(VARCHAR, STRUCT(cards MAP(VARCHAR, BIGINT), foil BOOLEAN))))"')

# Booster configurations as rows: cards of each sheet, and the sheet counts of each 0-based layout.
BOOSTER_SHEET_CARDS = f"""WITH b AS (
  SELECT set_code, unnest(map_entries(json_transform(booster_json, '{_BOOSTER_TYPE}'))) AS e
  FROM release_sets WHERE booster_json IS NOT NULL),
bb AS (SELECT set_code, e.key AS booster, e.value AS v FROM b),
sh AS (SELECT set_code, booster, unnest(map_entries(v.sheets)) AS s FROM bb),
cards AS (SELECT set_code, booster, s.key AS sheet, s.value.foil AS is_foil, unnest(map_entries(s.value.cards)) AS c
          FROM sh),
lay AS (SELECT set_code, booster, i - 1 AS layout_index, v.boosters[i] AS l
        FROM bb, LATERAL (SELECT unnest(generate_series(1, coalesce(len(bb.v.boosters), 0))) AS i)),
lc AS (SELECT set_code, booster, layout_index, coalesce(l.weight, 1) AS layout_weight,
              unnest(map_entries(l.contents)) AS c FROM lay)
SELECT 'sheet_card' AS kind, set_code, booster, sheet, c.key AS uuid, CAST(NULL AS BIGINT) AS layout_index,
       c.value AS weight, CAST(NULL AS BIGINT) AS layout_weight, is_foil FROM cards
UNION ALL
SELECT 'layout', set_code, booster, c.key, NULL, layout_index, c.value, layout_weight, CAST(NULL AS BOOLEAN) FROM lc"""

REFERENCE_SQL = {
}
