"""Item-level operators: current rows, part explosion, ids and per-part fields.

All operators are ``DataFrame -> DataFrame``.  Per-part work reads the part
array in place (``get``, ``transform``, ``filter``) instead of exploding,
regrouping and joining back, so most of this module runs without a shuffle.
The only shuffles are the latest-row pick (on the printing id) and the
legacy-id lookup (an equi-join on the printing id and side).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardfolio import rules
from cardfolio.functions import expressions as X


def latest_per_key(df: DataFrame, key: Sequence[str] | str, order_col: str = "updated_at",
                   tie_breakers: Sequence[Column] = ()) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_col``.

    ``row_number() == 1`` lets Spark insert a partial window-group limit before
    the shuffle, so repeated rows are dropped map-side and the shuffle moves at
    most one row per key and input partition.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc_nulls_last(), *tie_breakers)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def current_items(feed: DataFrame) -> DataFrame:
    """The current version of each printing: greatest ``updated_at`` per ``id``."""
    return latest_per_key(feed, "id", "updated_at")


def explode_parts(df: DataFrame, parts_col: str = "card_faces") -> DataFrame:
    """One row per part: 0-based ``face_id``, ``side`` a-e (``a`` from index 5) and the part as ``face``.

    A row whose part list is null or empty keeps one row with ``face_id`` 0,
    a null ``side`` and a null ``face``.
    """
    exploded = df.select("*", F.posexplode_outer(parts_col).alias("_pos", "face"))
    return exploded.withColumns({
        "face_id": F.coalesce(F.col("_pos"), F.lit(0)).cast("bigint"),
        "side": X.part_side(F.col("_pos")),
    }).drop("_pos")


def side_or_a(side: Column | str = "side") -> Column:
    """The part side, reading a null side (single-part items) as ``a``."""
    c = F.col(side) if isinstance(side, str) else side
    return F.coalesce(c, F.lit(rules.SIDE_LETTERS[0]))


def part_uuid(id_col: str = "id", side_col: str = "side") -> Column:
    """Generated part uuid: UUIDv5(DNS, id + side), a null side read as ``a``."""
    return X.uuid5(F.concat(F.col(id_col), side_or_a(side_col)))


def printing_uuid(id_col: Column | str = "id") -> Column:
    """Built uuid of the first part of a printing: UUIDv5(DNS, id + ``a``)."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return X.uuid5(F.concat(c, F.lit(rules.SIDE_LETTERS[0])))


def assign_stable_ids(parts: DataFrame, legacy: DataFrame | None = None) -> DataFrame:
    """Add ``uuid``: the recorded legacy id of (id, side) if any, else the generated part uuid.

    Several legacy rows for one part resolve to the smallest legacy id.  The
    legacy table is pre-aggregated to one row per id before the join, so the
    join never fans out, and parts that lie by id stay where they are.
    """
    generated = part_uuid()
    if legacy is None:
        return parts.withColumn("uuid", generated)
    by_part = legacy.groupBy(F.col("source_id").alias("_lid"), side_or_a("side").alias("_lside")).agg(F.min("legacy_uuid").alias("_luuid"))
    lookup = by_part.groupBy("_lid").agg(F.map_from_entries(F.collect_list(F.struct("_lside", "_luuid"))).alias("_legacy"))
    joined = parts.join(lookup, parts["id"] == lookup["_lid"], "left")
    return joined.withColumn("uuid", F.coalesce(F.col("_legacy")[side_or_a("side")], generated)).drop("_lid", "_legacy")


def face_value(field: str) -> Column:
    """``coalesce(part field, item field)``."""
    return F.coalesce(F.col("face")[field], F.col(field))


def resolve_part_fields(parts: DataFrame) -> DataFrame:
    """Per-part fields: part value first, then item value, with the layout rules for names and colours.

    Power and toughness on a part row come from the part even when null.
    Colours come from the part's own cost for split and aftermath parts and
    for the second part of an adventure (none when the item is a land).
    """
    has_face = F.col("face").isNotNull()
    layout = F.col("layout")
    cost_colored = layout.isin(*rules.COST_COLOR_LAYOUTS) | ((layout == "adventure") & (F.col("face_id") == 1))
    adventure_land = (layout == "adventure") & (F.col("face_id") == 1) & F.coalesce(F.col("type_line").contains("Land"), F.lit(False))
    colors = (F.when(adventure_land, X.empty_string_array())
              .when(cost_colored, X.symbol_set(F.col("face")["mana_cost"]))
              .otherwise(face_value("colors")))
    return parts.withColumns({
        "face_name": F.when(layout.isin(*rules.FACE_NAME_LAYOUTS), F.col("face")["name"]),
        "mana_cost": face_value("mana_cost"),
        "type_line": face_value("type_line"),
        "oracle_text": face_value("oracle_text"),
        "watermark": face_value("watermark"),
        "power": F.when(has_face, F.col("face")["power"]).otherwise(F.col("power")),
        "toughness": F.when(has_face, F.col("face")["toughness"]).otherwise(F.col("toughness")),
        "colors": colors,
    })


def propagate_first_part(df: DataFrame) -> DataFrame:
    """Every part takes the first part's resolved watermark (null included); split items whose
    second part's text starts with ``Aftermath`` become layout ``aftermath`` on all parts.

    Both read the item's part array directly, so there is no window and no shuffle.
    """
    faces = F.col("card_faces")
    first_wm = F.when(F.size(F.coalesce(faces, F.array())) > 0, F.coalesce(F.get(faces, 0)["watermark"], F.col("watermark"))) \
        .otherwise(F.col("watermark"))
    second_text = F.coalesce(F.get(faces, 1)["oracle_text"], F.col("oracle_text"))
    is_aftermath = (F.col("layout") == "split") & (F.size(F.coalesce(faces, F.array())) > 1) & \
        F.coalesce(second_text.startswith("Aftermath"), F.lit(False))
    return df.withColumns({
        "watermark": first_wm,
        "layout": F.when(is_aftermath, F.lit("aftermath")).otherwise(F.col("layout")),
    })


def score_costs(parts: DataFrame) -> DataFrame:
    """``face_mana_value`` from the part's cost; ``mana_value`` is the item's unless the layout scores per part."""
    cost = face_value("mana_cost")
    fmv = X.symbol_score(cost)
    return parts.withColumns({
        "face_mana_value": fmv,
        "mana_value": F.when(F.col("layout").isin(*rules.FACE_MANA_VALUE_LAYOUTS), fmv).otherwise(F.col("cmc")),
    })


def keep_mentioned(terms: Column, text: Column) -> Column:
    """Terms that occur in ``text`` as a case-insensitive literal substring; [] when none or text is null."""
    lowered = F.lower(text)
    kept = F.filter(F.coalesce(terms, X.empty_string_array()), lambda k: F.coalesce(F.instr(lowered, F.lower(k)) > 0, F.lit(False)))
    return F.when(text.isNull(), X.empty_string_array()).otherwise(kept)


def pack_identifiers(parts: DataFrame) -> DataFrame:
    """External ids of each part as strings; the positional multiverse id is ``ids[min(face_id, len-1)]``."""
    mv = F.col("multiverse_ids")
    pos = F.least(F.col("face_id"), F.size(mv) - 1).cast("int")
    return parts.withColumns({
        "feed_id": F.col("id"),
        "oracle_id_ref": face_value("oracle_id"),
        "illustration_ref": face_value("illustration_id"),
        "market_product_ref": F.col("market_product_id").cast("string"),
        "mcm_id": F.col("eu_market_id").cast("string"),
        "mtgo_ref": F.col("mtgo_id").cast("string"),
        "multiverse_id": F.when(F.size(mv) > 0, F.get(mv, pos).cast("string")),
    })


def legacy_style_id(parts: DataFrame) -> DataFrame:
    """Older-scheme id: tokens hash name, colours, power, toughness, side, release and id; others hash ``sf`` + id + name."""
    nm = F.coalesce(F.col("face")["name"], F.col("name"))
    is_token = F.coalesce(F.col("type_line").contains("Token") | F.col("type_line").contains("Card"), F.lit(False))
    e = F.lit("")
    token_text = F.concat(
        F.coalesce(nm, e), F.coalesce(F.array_join(F.col("colors"), ""), e), F.coalesce(F.col("power"), e),
        F.coalesce(F.col("toughness"), e), F.coalesce(F.col("side"), e),
        F.coalesce(F.expr("substring(set_code, 2)"), e), F.coalesce(F.col("id"), e))
    other_text = F.concat(F.lit("sf"), F.coalesce(F.col("id"), e), F.coalesce(nm, e))
    return parts.withColumn("v4_id", X.uuid5(F.when(is_token, token_text).otherwise(other_text)))


def split_type_line(type_line: Column, supertypes: Sequence[str] = rules.SUPERTYPES,
                    phrases: Sequence[str] = rules.MULTI_WORD_SUBTYPES) -> tuple[Column, Column, Column]:
    """(supertypes, types, subtypes) of a type line; a null one reads as ``Card``.

    Words before the first long dash are supertypes if listed, else types.  After it each listed phrase or single word
    is a subtype; the text after a ``Plane`` is one subtype as a whole.
    """
    dash = " — "
    line = F.concat(F.coalesce(type_line, F.lit("Card")), F.lit(dash))
    kinds, rest = F.split_part(line, F.lit(dash), F.lit(1)), F.trim(F.regexp_extract(line, f"(?s){dash}(.*){dash}$", 1))
    subtype = "|".join([*(f"{re.escape(p)}(?= |$)" for p in phrases), "[^ ]+"])
    listed = F.array(*map(F.lit, supertypes))
    found = F.regexp_extract_all(rest, F.lit(subtype), F.lit(0))
    return (F.filter(F.split(kinds, " "), lambda word: F.array_contains(listed, word)),
            F.filter(F.split(kinds, " "), lambda word: ~F.array_contains(listed, word)),
            F.when(kinds.startswith("Plane") & (rest != ""), F.array(rest)).otherwise(found))


def is_token_item(layout: Column, type_line: Column) -> Column:
    """Token rule: a token layout, a type line containing ``Token``, or type line ``Dungeon``/``Card``."""
    return (layout.isin(*rules.TOKEN_LAYOUTS) | F.coalesce(type_line.contains("Token"), F.lit(False))
            | F.coalesce(type_line.isin(*rules.TOKEN_TYPE_LINES), F.lit(False)))


def split_by_rule(df: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Two frames from one input: rows where ``predicate`` holds and the rest (null counts as false)."""
    p = F.coalesce(predicate, F.lit(False))
    return df.filter(p), df.filter(~p)


def edit_promo_tags(df: DataFrame) -> DataFrame:
    """Booster types from the flag and deck tags as given; then add ``planeswalkerstamped`` for
    numbers ending in ``p``, drop ``playtest`` and turn [] into null."""
    tags = F.coalesce(F.col("promo_types"), X.empty_string_array())
    deck = F.arrays_overlap(tags, F.array(F.lit("starterdeck"), F.lit("planeswalkerdeck")))
    booster_types = F.concat(
        F.when(F.col("booster") == F.lit(True), F.array(F.lit("default"))).otherwise(X.empty_string_array()),
        F.when(deck, F.array(F.lit("deck"))).otherwise(X.empty_string_array()),
    )
    add = F.coalesce(F.col("collector_number").endswith("p"), F.lit(False)) & ~F.array_contains(tags, "planeswalkerstamped")
    added = F.when(add, F.concat(tags, F.array(F.lit("planeswalkerstamped")))).otherwise(tags)
    removed = F.array_remove(added, "playtest")
    return df.withColumns({
        "booster_types": booster_types,
        "promo_types": F.when(F.size(removed) > 0, removed),
    })


def derive_availability(df: DataFrame) -> DataFrame:
    """Sorted distinct platforms from ``games`` plus ``mtgo`` (an mtgo id) and ``paper`` (multiverse ids)."""
    games = F.filter(F.coalesce(F.col("games"), X.empty_string_array()), lambda g: g.isNotNull())
    extra = F.concat(
        F.when(F.col("mtgo_id").isNotNull(), F.array(F.lit("mtgo"))).otherwise(X.empty_string_array()),
        F.when(F.coalesce(F.size(F.col("multiverse_ids")), F.lit(0)) > 0, F.array(F.lit("paper"))).otherwise(X.empty_string_array()),
    )
    return df.withColumn("availability", F.array_sort(F.array_distinct(F.concat(games, extra))))


def variant_ids(uuid: Column, finishes: Column, language: Column,
                variants: Sequence[str] = rules.FINISH_ORDER) -> dict[str, Column]:
    """One id per offered finish: UUIDv5(uuid + ``_`` + finish + ``_`` + language), null if not offered."""
    return {
        v: F.when(F.coalesce(F.array_contains(finishes, v), F.lit(False)),
                  X.uuid5(F.concat(uuid, F.lit("_" + v + "_"), language)))
        for v in variants
    }
