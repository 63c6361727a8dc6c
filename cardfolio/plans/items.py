"""Item jobs over a folder of landed tables.

Each public function takes ``(spark, base)``, where ``base`` is the folder
holding ``<table>.parquet`` files, and returns a DataFrame.  The functions
compose the operators of :mod:`cardfolio.operators`; none collects data to the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardfolio import rules
from cardfolio.functions import expressions as X
from cardfolio.operators import items as I
from cardfolio.sources.tables import Tables


def current(spark: SparkSession, base: str) -> DataFrame:
    """Current rows of the item feed: the latest version of each printing id."""
    return I.current_items(Tables(spark, base).card_feed)


def parts(spark: SparkSession, base: str) -> DataFrame:
    """One row per part of every current item."""
    return I.explode_parts(current(spark, base))


def stable_parts(spark: SparkSession, base: str) -> DataFrame:
    """Part rows with their stable uuid (legacy id first)."""
    return I.assign_stable_ids(parts(spark, base), Tables(spark, base).legacy_uuids)


def explode_card_faces(spark: SparkSession, base: str) -> DataFrame:
    """One row per part with its 0-based index, side letter, part name and generated uuid."""
    return parts(spark, base).select(
        "id", "face_id", "side", F.col("face")["name"].alias("face_name"), I.part_uuid().alias("uuid"))


def stable_uuids(spark: SparkSession, base: str) -> DataFrame:
    """Stable uuid per part; also the source-id to uuid map of the build."""
    return stable_parts(spark, base).select("id", "face_id", "side", "uuid")


def face_fields(spark: SparkSession, base: str) -> DataFrame:
    """Each part's own fields, falling back to the item's."""
    return I.resolve_part_fields(parts(spark, base)).select(
        "id", "face_id", "face_name", "mana_cost", "type_line", "oracle_text", "watermark",
        "power", "toughness", "colors")


def face_watermark_propagation(spark: SparkSession, base: str) -> DataFrame:
    """Every part takes its first part's watermark; split items with an Aftermath back become aftermath."""
    return I.explode_parts(I.propagate_first_part(current(spark, base))).select("id", "face_id", "watermark", "layout")


def mana_value(spark: SparkSession, base: str) -> DataFrame:
    """Per-part symbol score and the item's mana value."""
    return I.score_costs(parts(spark, base)).select("id", "face_id", "face_mana_value", "mana_value")


def cost_colors(spark: SparkSession, base: str) -> DataFrame:
    """Colour letters found in each part's cost, in WUBRG order."""
    return parts(spark, base).select("id", "face_id", X.symbol_set(I.face_value("mana_cost")).alias("colors"))


def loyalty_text_brackets(spark: SparkSession, base: str) -> DataFrame:
    """Part text with leading signed loyalty costs bracketed."""
    return parts(spark, base).select("id", "face_id", X.bracket_loyalty(I.face_value("oracle_text")).alias("text"))


def face_keywords(spark: SparkSession, base: str) -> DataFrame:
    """Keywords of the item that occur in the part's own text."""
    return parts(spark, base).select(
        "id", "face_id", I.keep_mentioned(F.col("keywords"), I.face_value("oracle_text")).alias("keywords"))


def identifier_struct(spark: SparkSession, base: str) -> DataFrame:
    """External ids of each part as text."""
    return I.pack_identifiers(parts(spark, base)).select(
        "id", "face_id", "feed_id", F.col("oracle_id_ref").alias("oracle_id"),
        F.col("illustration_ref").alias("illustration_id"), "market_product_ref", "mcm_id",
        F.col("mtgo_ref").alias("mtgo_id"), "multiverse_id")


def legacy_style_ids(spark: SparkSession, base: str) -> DataFrame:
    """Older-scheme id per part."""
    return I.legacy_style_id(parts(spark, base)).select("id", "face_id", "v4_id")


def ascii_names(spark: SparkSession, base: str) -> DataFrame:
    """ASCII-folded name where folding changes it."""
    cur = current(spark, base)
    folded = X.fold_ascii(F.col("name"))
    return cur.select("id", "name", F.when(F.col("name").isNotNull() & (folded != F.col("name")), folded).alias("ascii_name"))


def availability(spark: SparkSession, base: str) -> DataFrame:
    """Sorted platforms per printing."""
    return I.derive_availability(current(spark, base)).select("id", "availability")


def finish_order(spark: SparkSession, base: str) -> DataFrame:
    """Finishes in domain order and colour identity in WUBRG order."""
    return current(spark, base).select(
        "id",
        X.sort_by_rank("finishes", rules.FINISH_ORDER).alias("finishes"),
        X.sort_by_rank("color_identity", rules.COLOR_ORDER, null_as_empty=True).alias("color_identity"))


def type_line_parts(spark: SparkSession, base: str) -> DataFrame:
    """Supertypes, types and subtypes of each printing's type line."""
    sup, typ, sub = I.split_type_line(F.col("type_line"))
    return current(spark, base).select("id", sup.alias("supertypes"), typ.alias("types"), sub.alias("subtypes"))


def promo_tags(spark: SparkSession, base: str) -> DataFrame:
    """Edited promo tags and booster types."""
    return I.edit_promo_tags(current(spark, base)).select("id", "promo_types", "booster_types")


def split_cards_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Kind ``token`` or ``card`` per printing."""
    cur = current(spark, base)
    tok = F.coalesce(I.is_token_item(F.col("layout"), F.col("type_line")), F.lit(False))
    return cur.select("id", F.when(tok, F.lit("token")).otherwise(F.lit("card")).alias("kind"))


def language_labeled(spark: SparkSession, base: str, cur: DataFrame | None = None) -> DataFrame:
    """Current rows with ``language``: the label of the exact code, else the code itself.

    The code table is a fixed, tiny dimension, so it is broadcast.
    """
    t = Tables(spark, base)
    cur = current(spark, base) if cur is None else cur
    codes = t.language_codes.groupBy("code").agg(F.min("language").alias("_language"))
    return (cur.join(F.broadcast(codes), cur["lang"] == codes["code"], "left")
            .withColumn("language", F.coalesce(F.col("_language"), F.col("lang"))).drop("code", "_language"))


def language_labels(spark: SparkSession, base: str) -> DataFrame:
    """Language name per printing."""
    return language_labeled(spark, base).select("id", "lang", "language")


def finish_sku_ids(spark: SparkSession, base: str) -> DataFrame:
    """One id per offered finish of each built part."""
    t = Tables(spark, base)
    cur = language_labeled(spark, base)
    p = I.assign_stable_ids(I.explode_parts(cur), t.legacy_uuids)
    ids = I.variant_ids(F.col("uuid"), F.col("finishes"), F.col("language"))
    return p.select("uuid", *[c.alias(k) for k, c in ids.items()])


def other_face_ids(spark: SparkSession, base: str) -> DataFrame:
    """Uuids of the other parts of the same item, in side order.

    The part uuids are gathered on the item row itself (one aggregate keyed by
    printing id), so no whole-release window is needed.
    """
    p = stable_parts(spark, base)
    per_item = p.groupBy("id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("side"), F.col("face_id"), F.col("uuid")))).alias("_parts"))
    joined = p.join(per_item, "id")
    others = F.transform(F.filter(F.col("_parts"), lambda s: s["face_id"] != F.col("face_id")), lambda s: s["uuid"])
    token_with_parts = (F.col("layout") == "token") & (F.coalesce(F.size(F.col("all_parts")), F.lit(0)) > 0)
    return joined.select("uuid", F.when(token_with_parts, F.lit(None).cast("array<string>")).otherwise(others).alias("other_face_ids"))


def reverse_related(spark: SparkSession, base: str) -> DataFrame:
    """Sorted distinct names of related parts other than the item itself."""
    cur = current(spark, base)
    names = F.transform(F.coalesce(F.col("all_parts"), F.array()), lambda p: p["name"])
    kept = F.filter(names, lambda n: n.isNotNull() & (F.trim(n) != F.coalesce(F.trim(F.col("name")), F.lit("\u0000"))))
    return cur.select("id", F.array_sort(F.array_distinct(kept)).cast("array<string>").alias("reverse_related"))


def related_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Related token parts resolved to sorted built uuids through the id map."""
    t = Tables(spark, base)
    cur = current(spark, base)
    id_map = I.assign_stable_ids(
        cur.select("id", F.lit(None).cast("string").alias("side"), F.lit(0).cast("bigint").alias("face_id")),
        t.legacy_uuids).select(F.col("id").alias("_tid"), F.col("uuid").alias("_tuuid"))
    refs = (cur.select("id", F.explode(F.filter(F.coalesce(F.col("all_parts"), F.array()),
                                                lambda p: (p["component"] == "token") & (p["id"] != F.col("id")))).alias("p"))
            .select("id", F.col("p")["id"].alias("_tid")))
    resolved = refs.join(id_map, "_tid").groupBy("id").agg(F.array_sort(F.collect_set("_tuuid")).alias("token_uuids"))
    return (cur.select("id").join(resolved, "id", "left")
            .select("id", F.coalesce(F.col("token_uuids"), X.empty_string_array()).alias("token_uuids")))


def releases(spark: SparkSession, base: str) -> DataFrame:
    """Release metadata keyed by upper-cased code (small dimension: one row per release)."""
    return Tables(spark, base).release_sets.withColumn("_code", F.upper(F.col("set_code")))


def with_release(spark: SparkSession, base: str, df: DataFrame, cols: list[str]) -> DataFrame:
    """``df`` with the named release columns (prefixed ``rel_``), looked up by upper-cased release code."""
    rel = releases(spark, base).select("_code", *[F.col(c).alias("rel_" + c) for c in cols])
    return df.join(rel, F.upper(df["set_code"]) == rel["_code"], "left").drop("_code")


def legality_statuses(spark: SparkSession, base: str) -> DataFrame:
    """One row per printing and format: title-cased status, null when not legal or memorabilia."""
    cur = with_release(spark, base, current(spark, base), ["set_type"])
    fmt_fields = [f.name for f in cur.schema["legalities"].dataType.fields]
    stacked = cur.filter(F.col("legalities").isNotNull()).select(
        "id", "rel_set_type",
        F.explode(F.array(*[F.struct(F.lit(f).alias("format"), F.col("legalities")[f].alias("v")) for f in fmt_fields])).alias("s"))
    v = F.col("s")["v"]
    status = F.when(v.isNull() | (v == "not_legal") | F.coalesce(F.col("rel_set_type") == "memorabilia", F.lit(False)),
                    F.lit(None).cast("string")).otherwise(X.capitalize_first(v))
    return stacked.select("id", F.col("s")["format"].alias("format"), status.alias("status"))


def rule_flags(spark: SparkSession, base: str) -> DataFrame:
    """True-or-null flags: funny release, future frame, and a release date that differs from the release's."""
    cur = with_release(spark, base, current(spark, base), ["set_type", "release_date"])
    return cur.select(
        "id",
        F.when(F.col("rel_set_type") == "funny", F.lit(True)).alias("is_funny"),
        F.when(F.col("frame") == "future", F.lit(True)).alias("is_timeshifted"),
        F.when(F.col("released_at").isNotNull() & (F.col("rel_release_date").isNull() |
               (F.col("released_at") != F.col("rel_release_date"))), F.col("released_at")).alias("original_release_date"))


def playable_in(cur: DataFrame, fmt: str) -> DataFrame:
    """Current rows Legal or Restricted in ``fmt`` and with a name, plus their title-cased ``status``."""
    st = F.lower(F.col("legalities")[fmt])
    kept = cur.filter(st.isin("legal", "restricted") & F.col("name").isNotNull() & (F.trim(F.col("name")) != ""))
    return kept.withColumn("status", X.capitalize_first(F.col("legalities")[fmt]))


def format_extract(spark: SparkSession, base: str, fmt: str = "modern") -> DataFrame:
    """Printings Legal or Restricted in one format, with a name."""
    return playable_in(current(spark, base), fmt).select(F.upper("set_code").alias("set_code"), "id", "status")


def fully_rated_releases(spark: SparkSession, base: str, fmt: str = "modern") -> DataFrame:
    """Releases of rated types where every non-``A-`` item has a status (legal, restricted or banned)."""
    cur = current(spark, base)
    rel = releases(spark, base).filter(F.col("set_type").isin(*rules.RATED_SET_TYPES)).select("_code", "set_code")
    ok = F.lower(F.col("legalities")[fmt]).isin("legal", "restricted", "banned")
    exempt = F.coalesce(F.col("name").startswith("A-"), F.lit(False))
    per = cur.groupBy(F.upper("set_code").alias("_code")).agg(
        F.bool_and(exempt | F.coalesce(ok, F.lit(False))).alias("_all"))
    return rel.join(per, "_code").filter("_all").select("set_code")


def best_language_row(spark: SparkSession, base: str) -> DataFrame:
    """One row per (release, number): English first, then the smallest id."""
    cur = current(spark, base).withColumn("set_code", F.upper("set_code"))
    w = Window.partitionBy("set_code", "collector_number").orderBy(F.when(F.col("lang") == "en", 0).otherwise(1), "id")
    return cur.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select("set_code", "collector_number", "id", "lang")


def default_language_rows(spark: SparkSession, base: str, cur: DataFrame | None = None) -> DataFrame:
    """Rows kept as default language: within (release, number, entity) only English rows when any exist."""
    cur = current(spark, base) if cur is None else cur
    grp = [F.upper("set_code"), F.col("collector_number"), F.coalesce(F.col("oracle_id"), F.concat(F.lit("\u0000"), F.col("id")))]
    w = Window.partitionBy(*grp)
    has_en = F.max(F.when(F.col("lang") == "en", 1).otherwise(0)).over(w)
    return cur.withColumn("_has_en", has_en).filter((F.col("_has_en") == 0) | (F.col("lang") == "en")).drop("_has_en")


def default_language_ids(spark: SparkSession, base: str) -> DataFrame:
    """(id, lang) of the default-language rows."""
    return default_language_rows(spark, base).select("id", "lang")


def printings_per_entity(spark: SparkSession, base: str, cur: DataFrame | None = None) -> DataFrame:
    """Sorted distinct releases per canonical entity (``cur``: current rows already computed, if any)."""
    cur = current(spark, base) if cur is None else cur
    oid = F.coalesce(F.col("oracle_id"), F.get(F.col("card_faces"), 0)["oracle_id"])
    return (cur.select(oid.alias("oracle_id"), F.upper("set_code").alias("s")).filter(F.col("oracle_id").isNotNull())
            .groupBy("oracle_id").agg(F.array_sort(F.collect_set("s")).alias("printings")))


def languages_per_release(spark: SparkSession, base: str) -> DataFrame:
    """Sorted distinct language names per release, with English always present."""
    cur = language_labeled(spark, base)
    return (cur.groupBy(F.upper("set_code").alias("set_code"))
            .agg(F.array_sort(F.array_union(F.collect_set("language"), F.array(F.lit("English")))).alias("languages")))


def all_items_index(spark: SparkSession, base: str) -> DataFrame:
    """Items and tokens unioned by name (missing columns null), one row per part uuid."""
    t = Tables(spark, base)
    cur = current(spark, base)
    tok = F.coalesce(I.is_token_item(F.col("layout"), F.col("type_line")), F.lit(False))
    tokens, cards = I.split_by_rule(cur, tok)
    cards = cards.drop("all_parts").withColumn("kind", F.lit("card"))
    tokens = tokens.drop("legalities").withColumn("kind", F.lit("token"))
    both = cards.unionByName(tokens, allowMissingColumns=True)
    p = I.assign_stable_ids(I.explode_parts(both), t.legacy_uuids)
    return p.select("uuid", "kind", "name", F.col("legalities")["modern"].alias("legality_modern"))


def value_enumerations(spark: SparkSession, base: str) -> DataFrame:
    """Distinct non-null values of chosen scalar and list columns, plus the format names."""
    cur = current(spark, base)
    scalars = ["layout", "rarity", "border_color", "frame"]
    lists = ["finishes", "keywords", "promo_types", "games"]
    formats = [f.name for f in cur.schema["legalities"].dataType.fields]
    pairs = [F.array(F.struct(F.lit(c).alias("field"), F.col(c).alias("value"))) for c in scalars]

    def tagged(c: str):
        return lambda v: F.struct(F.lit(c).alias("field"), v.alias("value"))

    pairs += [F.transform(F.coalesce(F.col(c), X.empty_string_array()), tagged(c)) for c in lists]
    pairs.append(F.array(*[F.struct(F.lit("formats").alias("field"), F.lit(f).alias("value")) for f in formats]))
    values = cur.select(F.explode(F.concat(*pairs)).alias("p")).select("p.field", "p.value").filter(F.col("value").isNotNull())
    return values.distinct().select(F.lit("cards").alias("category"), "field", "value")


def printing_preference() -> Column:
    """Sort key of an entity's printings, the one to prefer first; needs the release's ``rel_set_type``."""
    return F.struct(
        F.coalesce(F.col("rel_set_type") == "funny", F.lit(False)).alias("a"),
        F.coalesce(F.col("border_color") == "gold", F.lit(False)).alias("b"),
        (F.coalesce(F.size(F.col("promo_types")), F.lit(0)) > 0).alias("c"),
        ~F.coalesce(F.array_contains(F.col("games"), "paper"), F.lit(False)).alias("d"),
        F.col("legalities")["vintage"].isNull().alias("e"),
        F.col("id").alias("f"))


def canonical_entities(spark: SparkSession, base: str, cur: DataFrame | None = None,
                       formats: Sequence[str] = rules.CANONICAL_FORMATS) -> DataFrame:
    """One record per canonical entity: preferred row's name and per-format first non-null status.

    ``cur`` is the current item table when the caller has already computed it.  Each of ``formats`` gives a column.
    """
    cur = current(spark, base) if cur is None else cur
    cur = with_release(spark, base, cur, ["set_type"]).filter(F.col("oracle_id").isNotNull())
    cur = cur.withColumn("_pref", printing_preference())
    aggs = [F.min_by("name", "_pref").alias("name")]
    for fmt in formats:
        v = F.nullif(F.col("legalities")[fmt], F.lit("not_legal"))
        aggs.append(X.capitalize_first(F.min_by(v, F.when(v.isNotNull(), F.col("_pref")))).alias(fmt))
    aggs.append(F.count_distinct(F.upper("set_code")).alias("n_printings"))
    return cur.groupBy("oracle_id").agg(*aggs)


def entity_translations(spark: SparkSession, base: str, cur: DataFrame | None = None) -> DataFrame:
    """Each canonical entity's most complete translation per language: the one with the most translated part names.

    Among equals the preferred printing counts.  Codes that share a language's name are one language.
    """
    cur = with_release(spark, base, language_labeled(spark, base, cur), ["set_type"])
    translated = cur.filter((F.col("lang") != "en") & (F.col("language") != "English") & F.col("oracle_id").isNotNull()
                            & F.col("printed_name").rlike(r"\S"))
    names = F.coalesce(F.transform("card_faces", lambda part: part["printed_name"]), X.empty_string_array())
    n_translated = F.size(F.filter(names, lambda name: F.coalesce(name.rlike(r"\S"), F.lit(False))))
    best = F.min_by(F.struct(F.col("printed_name").alias("name"), names.alias("face_names")),
                    F.struct((-n_translated).alias("n"), printing_preference().alias("p")))
    return translated.groupBy("oracle_id", "language").agg(best.alias("t")).select("oracle_id", "language", "t.*")
