"""Building blocks for the reference SQL that states what some jobs return.

The reference SQL is plain DuckDB SQL over views named after the landed
tables.  It is an independent, row-at-a-time statement of each job's result,
used by the tests to check the Spark plans.
"""

from __future__ import annotations

DNS_NAMESPACE_HEX = "6ba7b8109dad11d180b400c04fd430c8"


def uuid5(expr: str) -> str:
    """DuckDB expression for UUIDv5 in the DNS namespace of a text expression."""
    h = f"sha1(unhex('{DNS_NAMESPACE_HEX}') || encode({expr}))"
    return (f"(CASE WHEN ({expr}) IS NULL THEN NULL ELSE substr({h},1,8) || '-' || substr({h},9,4) || '-5' || "
            f"substr({h},14,3) || '-' || translate(substr({h},17,1),'0123456789abcdef','89ab89ab89ab89ab') || "
            f"substr({h},18,3) || '-' || substr({h},21,12) END)")


# Current rows of the item feed: greatest updated_at per id.
CURRENT = """WITH cur AS (
  SELECT * FROM card_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
)"""

# One row per part: face_id, side and the part struct (null for single-part items).
PARTS = CURRENT + """,
parts AS (
  SELECT c.*, f.i - 1 AS face_id, c.card_faces[f.i] AS face,
         CASE WHEN f.i <= 5 THEN ['a','b','c','d','e'][f.i] ELSE 'a' END AS side
  FROM cur c, LATERAL (SELECT unnest(range(1, coalesce(len(c.card_faces), 0) + 1)) AS i) f
  UNION ALL BY NAME
  SELECT c.*, 0 AS face_id, NULL AS face, NULL AS side FROM cur c WHERE coalesce(len(c.card_faces), 0) = 0
)"""

# Parts with their stable uuid (smallest legacy id of (id, side), else generated).
STABLE = PARTS + f""",
legacy AS (
  SELECT source_id, coalesce(side, 'a') AS lside, min(legacy_uuid) AS legacy_uuid FROM legacy_uuids GROUP BY ALL
),
stable AS (
  SELECT p.*, coalesce(l.legacy_uuid, {uuid5("p.id || coalesce(p.side, 'a')")}) AS uuid
  FROM parts p LEFT JOIN legacy l ON l.source_id = p.id AND l.lside = coalesce(p.side, 'a')
)"""


def printing_uuid(id_expr: str) -> str:
    """DuckDB expression for the built uuid of a printing id: UUIDv5 of the id + ``a``."""
    return uuid5(f"{id_expr} || 'a'")
