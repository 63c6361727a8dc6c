"""Relationship jobs: ordering, variations, alternatives, revisions, translations and segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardfolio import rules
from cardfolio.functions import expressions as X
from cardfolio.operators import items as I
from cardfolio.operators import ordering as O
from cardfolio.plans import items as P
from cardfolio.session import cut_lineage
from cardfolio.sources.tables import Tables


def with_number_key(df: DataFrame, number: str = "collector_number", side: str = "side") -> DataFrame:
    """Flat sort-key columns of the natural collector order (usable by range partitioning)."""
    n = F.col(number)
    digits = F.regexp_replace(F.coalesce(n, F.lit("")), r"[^0-9]", "")
    return df.withColumns({
        "_k_value": X.digits_value(n),
        "_k_alpha": F.when(n.rlike(r"^[0-9]+$"), F.lit(0)).otherwise(F.lit(1)),
        "_k_digits": F.length(digits),
        "_k_side": F.col(side),
    })


NUMBER_KEY = ["_k_value", "_k_alpha", "_k_digits", "_k_side"]


def collector_order(spark: SparkSession, base: str) -> DataFrame:
    """Dense natural-order rank of each part within its release (skew-safe, no per-release window)."""
    p = with_number_key(P.parts(spark, base)).withColumn("set_code", F.upper("set_code"))
    order = [*NUMBER_KEY, "collector_number", "id"]
    ranked = O.dense_rank_within_groups(p.select("set_code", "id", "face_id", *order), ["set_code"], order)
    return ranked.select("set_code", "id", "face_id", "rank")


def variation_order_key(number: str = "collector_number") -> list:
    """Sort key of variations: the number after the last dash, else the first digit run, else 999999; then the text."""
    n = F.col(number)
    after_dash = F.nullif(F.regexp_extract(n, r"^.*-([0-9]+)", 1), F.lit("")).try_cast("bigint")
    first_run = F.nullif(F.regexp_extract(n, r"([0-9]+)", 1), F.lit("")).try_cast("bigint")
    return [F.coalesce(after_dash, first_run, F.lit(999999)).alias("k"), n.alias("n")]


def with_name_group(parts: DataFrame, part_name: Column | None = None) -> DataFrame:
    """Parts with the group that variations share: release, base name and, for some layouts, ``part_name``."""
    if part_name is None:
        part_name = F.when(F.col("layout").isin(*rules.FACE_NAME_LAYOUTS), F.col("face")["name"])
    return parts.withColumns({"_g_set": F.upper("set_code"), "_g_name": F.split(F.col("name"), r" \(", 2)[0], "_g_face": part_name})


NAME_GROUP = ["_g_set", "_g_name", "_g_face"]


def add_variations(grouped: DataFrame) -> DataFrame:
    """Grouped parts with ``variations``: the uuids of other items in the same group, in number order.

    One window per group, the printings of one name in one release, so no window grows with the table.
    """
    key = F.struct(*variation_order_key())
    group = Window.partitionBy(*NAME_GROUP).orderBy(key, "uuid", "id").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    members = grouped.withColumn("_members", F.collect_list(F.struct(F.col("uuid").alias("u"), F.col("id").alias("i"))).over(group))
    others = F.transform(F.filter(F.col("_members"), lambda m: m["i"] != F.col("id")), lambda m: m["u"])
    return members.withColumn("variations", others).drop("_members")


def variations_frame(spark: SparkSession, base: str) -> DataFrame:
    """Default-language parts with ``variations``."""
    t = Tables(spark, base)
    cur = P.default_language_rows(spark, base)
    return add_variations(with_name_group(I.assign_stable_ids(I.explode_parts(cur), t.legacy_uuids)))


def variations(spark: SparkSession, base: str) -> DataFrame:
    """Other built uuids of the same release, base name and part name, in number order."""
    return variations_frame(spark, base).select("uuid", "variations")


def flag_alternatives(v: DataFrame) -> DataFrame:
    """``is_alternative`` (true or null): within a print identity the lowest number is canonical; other
    rows with variations are alternatives unless basic lands, and ``A-`` names always are.

    A print identity lies within one name group, so rows that are dealt out by group stay where they are."""
    v = with_number_key(v)
    ident = ["_g_set", "_g_name", "name", "border_color", "frame", "frame_effects", "side"]
    w = Window.partitionBy(*ident).orderBy(*NUMBER_KEY, "collector_number", "id", "face_id")
    v = v.withColumn("_canon", F.row_number().over(w) == 1)
    basic = F.coalesce(F.col("type_line").startswith("Basic Land"), F.lit(False))
    flag = (F.when(F.coalesce(F.col("name").startswith("A-"), F.lit(False)), F.lit(True))
            .when(~F.col("_canon") & (F.size(F.col("variations")) > 0) & ~basic, F.lit(True)))
    return v.withColumn("is_alternative", flag).drop("_canon", *NUMBER_KEY)


def alternative_flags(spark: SparkSession, base: str) -> DataFrame:
    """Within a print identity the lowest number is canonical; other rows with variations are alternatives."""
    return flag_alternatives(variations_frame(spark, base)).select("uuid", "is_alternative")


def rebalanced_links(spark: SparkSession, base: str) -> DataFrame:
    """Pairs (revision ``A-Name``, original ``Name``) within a release, over default-language rows."""
    rows = P.default_language_rows(spark, base).select("id", F.upper("set_code").alias("set_code"), "name")
    rev = rows.filter(F.col("name").startswith("A-")).select(
        F.col("id").alias("revision_id"), "set_code", F.expr("substring(name, 3)").alias("_orig_name"))
    orig = rows.select(F.col("id").alias("original_id"), F.col("set_code").alias("_s"), F.col("name").alias("_orig_name"))
    pairs = rev.join(orig, (rev["set_code"] == orig["_s"]) & (rev["_orig_name"] == orig["_orig_name"]))
    return pairs.select("revision_id", "original_id", "set_code").distinct()


def foreign_rows(cur: DataFrame) -> DataFrame:
    """Non-English printings of each English row's (release, number): (id, language, name, foreign_uuid).

    ``cur`` carries ``language`` labels.  One non-English row per language
    (smallest id) is kept; nameless rows and numbers ending in s, d or a
    dagger are skipped.
    """
    cur = cur.withColumn("_s", F.upper("set_code"))
    tr = cur.filter((F.col("lang") != "en") & F.col("printed_name").isNotNull()
                    & ~F.col("collector_number").rlike("[sd†]$"))
    tr = tr.select("_s", "collector_number", F.col("id").alias("_fid"), "language", "lang", "printed_name")
    best = O.keep_best(tr, ["_s", "collector_number", "language"], [F.col("_fid")])
    en = cur.filter(F.col("lang") == "en").select("id", "_s", "collector_number")
    out = en.join(best, ["_s", "collector_number"])
    return out.select("id", "language", F.col("printed_name").alias("name"),
                      X.uuid5(F.concat(F.col("_fid"), F.lit("a_"), F.col("lang"))).alias("foreign_uuid"))


def foreign_part_rows(cur: DataFrame, parts: DataFrame) -> DataFrame:
    """Translations aligned to parts: (id, face_id, language, name, foreign_uuid) for each English part.

    The translation row of a (release, number, language) is chosen as in
    :func:`foreign_rows`; the first part keeps the item's translated name.
    A later part takes the translation's own part at
    the same index (its printed name, null when that part has none: a matched
    null overwrites); the id is UUIDv5 of the foreign id + side + ``_`` +
    language code, so the first part keeps the item-level id.
    """
    cur = cur.withColumn("_s", F.upper("set_code"))
    tr = cur.filter((F.col("lang") != "en") & F.col("printed_name").isNotNull()
                    & ~F.col("collector_number").rlike("[sd†]$"))
    tr = tr.select("_s", "collector_number", F.col("id").alias("_fid"), "language", "lang", "printed_name",
                   F.col("card_faces").alias("_faces"))
    best = O.keep_best(tr, ["_s", "collector_number", "language"], [F.col("_fid")])
    en = parts.filter(F.col("lang") == "en").select("id", "face_id", "side", F.upper("set_code").alias("_s"),
                                                    "collector_number")
    j = en.join(best, ["_s", "collector_number"])
    has_part = F.col("face_id") < F.coalesce(F.size("_faces"), F.lit(0))
    name = F.when(F.col("face_id") == 0, F.col("printed_name")) \
        .when(has_part, F.get("_faces", F.col("face_id").cast("int"))["printed_name"])
    fuuid = X.uuid5(F.concat(F.col("_fid"), I.side_or_a("side"), F.lit("_"), F.col("lang")))
    return j.select("id", "face_id", "language", name.alias("name"), fuuid.alias("foreign_uuid"))


def foreign_data(spark: SparkSession, base: str) -> DataFrame:
    """Non-English printings attached to English rows of the same release and number."""
    return foreign_rows(P.language_labeled(spark, base))


def duel_deck_sides(spark: SparkSession, base: str) -> DataFrame:
    """Deck letter per item of duel-deck releases: a new letter starts at a non-token, non-basic-land
    row that directly follows a basic land in number order; tokens get null.

    Gaps and islands without a window over a whole release: rows are ranked
    within their release (skew-safe), each row finds its predecessor by an
    equi-join on rank - 1, and the segment number is a skew-safe running sum
    of segment starts.
    """
    cur = P.with_release(spark, base, P.current(spark, base), ["set_type"]).withColumn("_s", F.upper("set_code"))
    dd = cur.filter((F.col("rel_set_type") == "duel_deck") | F.col("_s").startswith("DD") | (F.col("_s") == "GS1"))
    dd = dd.select("_s", "id", "collector_number",
                   F.coalesce(F.col("type_line").startswith("Basic Land"), F.lit(False)).alias("_basic"),
                   F.coalesce(F.col("type_line").rlike("Token|Emblem"), F.lit(False)).alias("_token"),
                   F.regexp_extract("collector_number", r"^([0-9]+)", 1).try_cast("int").alias("_num"))
    ranked = O.rank_within_groups(dd, ["_s"], ["_num", "collector_number", "id"], "_rank")
    prev = ranked.select(F.col("_s").alias("_ps"), (F.col("_rank") + 1).alias("_prank"), F.col("_basic").alias("_prev_basic"))
    j = ranked.join(prev, (ranked["_s"] == prev["_ps"]) & (ranked["_rank"] == prev["_prank"]), "left")
    starts = j.withColumn("_start", (F.coalesce(F.col("_prev_basic"), F.lit(False)) & ~F.col("_basic")
                                     & ~F.col("_token")).cast("bigint")).drop("_ps", "_prank", "_prev_basic")
    seg = O.running_sum_within_groups(starts, ["_s"], ["_rank"], "_start", "_seg")
    letter = F.when(F.col("_token"), F.lit(None).cast("string")).otherwise(
        F.expr("concat(if(_seg < 26, '', char(96 + _seg div 26)), char(97 + _seg % 26))"))  # z, then aa
    return seg.select(F.col("_s").alias("set_code"), "id", "collector_number", letter.alias("duel_deck"))


def foil_nonfoil_links(spark: SparkSession, base: str, releases: Sequence[str] | None = None) -> DataFrame:
    """Foil and nonfoil versions of each part of the default-language items, in the named releases or, by default, in all.

    Within a release and illustration, the first part in number order is the anchor.  Later parts with a nonfoil finish
    name it as their foil version, others as their nonfoil version, and it names the last later part of each kind.
    """
    items = P.default_language_rows(spark, base).withColumn("release", F.upper("set_code"))
    if releases is not None:
        items = items.filter(F.col("release").isin([code.upper() for code in releases]))
    parts = with_number_key(I.assign_stable_ids(I.explode_parts(items), Tables(spark, base).legacy_uuids)).select(
        "id", F.col("face_id").cast("bigint").alias("face_id"), "uuid", "release", *NUMBER_KEY, "collector_number",
        F.coalesce(F.col("face")["illustration_id"], F.col("illustration_id")).alias("illustration"),
        F.coalesce(F.array_contains("finishes", "nonfoil"), F.lit(False)).alias("nonfoil"))
    group = Window.partitionBy("release", "illustration")
    order = group.orderBy(*NUMBER_KEY, "collector_number", "id", "uuid")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    drawn = parts.filter("illustration is not null").withColumns(
        {"later": F.row_number().over(order) > 1, "anchor": F.first("uuid").over(whole)})

    def last(kind: Column) -> Column:
        return F.last(F.when(F.col("later") & kind, F.col("uuid")), ignorenulls=True).over(whole)

    drawn = drawn.withColumns({"last_nonfoil": last(F.col("nonfoil")), "last_foil": last(~F.col("nonfoil"))})
    columns = ["id", "face_id", "uuid"]
    linked = drawn.select(
        *columns,
        F.when(~F.col("later"), F.col("last_foil")).when(F.col("nonfoil"), F.col("anchor")).alias("foil_version_id"),
        F.when(~F.col("later"), F.col("last_nonfoil")).when(~F.col("nonfoil"), F.col("anchor")).alias("nonfoil_version_id"))
    none = F.lit(None).cast("string")
    return linked.unionByName(parts.filter("illustration is null").select(
        *columns, none.alias("foil_version_id"), none.alias("nonfoil_version_id")))


def label_composites(df: DataFrame, triplets: DataFrame) -> DataFrame:
    """Label composite items from (part_a, part_b, result) name triplets.

    Parts get side ``a`` and name ``part // result``; the result gets side ``b``;
    the previous name becomes ``face_name``.  The triplet table has one row
    per composite item; adaptive execution broadcasts it when it measures it
    as small.
    """
    roles = triplets.select(F.explode(F.array(
        F.struct(F.col("part_a").alias("_n"), F.lit("a").alias("_side"), F.col("result").alias("_result")),
        F.struct(F.col("part_b").alias("_n"), F.lit("a").alias("_side"), F.col("result").alias("_result")),
        F.struct(F.col("result").alias("_n"), F.lit("b").alias("_side"), F.lit(None).cast("string").alias("_result")),
    )).alias("r")).select("r.*").dropDuplicates(["_n"])
    j = df.join(roles, df["name"] == roles["_n"], "left")
    is_meld = F.col("_side").isNotNull()
    return j.withColumns({
        "face_name": F.when(is_meld, F.col("name")),
        "side": F.when(is_meld, F.col("_side")).otherwise(F.col("side")),
        "name": F.when(is_meld & (F.col("_side") == "a") & F.col("_result").isNotNull(),
                       F.concat(F.col("name"), F.lit(" // "), F.col("_result"))).otherwise(F.col("name")),
    }).drop("_n", "_side", "_result")


def composite_triplets(cur: DataFrame) -> DataFrame:
    """(part_a, part_b, result) names, from items that name their result among their related parts."""
    results = F.filter("all_parts", lambda p: p["component"] == "meld_result")
    links = cur.select(F.col("name").alias("part"), F.explode(results).alias("r")).select("part", "r.name")
    parts = F.sort_array(F.collect_set("part"))  # two to a result
    return (links.filter("part <> name").groupBy(F.col("name").alias("result")).agg(parts.alias("parts"))
            .select(F.get("parts", F.lit(0)).alias("part_a"), F.get("parts", F.lit(1)).alias("part_b"), "result"))


def meld_labels(spark: SparkSession, base: str) -> DataFrame:
    """Composite items, parts and results, labelled with side and combined name."""
    cur = P.current(spark, base)
    items = cur.select("id", "set_code", "name", F.lit(None).cast("string").alias("side"))
    labeled = label_composites(items, composite_triplets(cur))
    return labeled.filter("side is not null").select("id", "set_code", "name", "face_name", "side")


def link_composites(cur: DataFrame) -> DataFrame:
    """Links between the parts of composite items and the item they combine into, within a release and language.

    A ``part`` gets one result, a ``result`` its parts, sorted.  Where a release holds several versions, items count whose
    collector numbers differ by at most 1; without any such result, or with fewer than two such parts, all count.
    """
    number = F.regexp_extract("collector_number", "^[0-9]+", 0).try_cast("bigint")
    results = F.filter("all_parts", lambda p: p["component"] == "meld_result")
    rows = cut_lineage(cur.select("id", F.upper("set_code").alias("release"), "lang", F.trim("name").alias("name"),
                                  number.alias("number"), F.transform(results, lambda p: F.trim(p["name"])).alias("into")))
    parts = rows.select(F.col("id").alias("part"), "release", "lang", F.col("name").alias("own_name"),
                        F.col("number").alias("part_number"), F.explode(F.array_distinct("into")).alias("name"))
    pairs = parts.filter(~F.col("own_name").eqNullSafe(F.col("name"))).join(rows.drop("into"), ["release", "lang", "name"])
    near = F.abs(F.col("part_number") - F.col("number")) <= 1

    def link(role: str, of: str, other: str) -> Column:
        return F.struct(F.lit(role).alias("role"), F.col(of).alias("item"), F.col(other).alias("other"), near.alias("near"))

    links = pairs.select(F.inline(F.array(link("part", "part", "id"), link("result", "id", "part"))))
    sets = links.groupBy(F.col("item").alias("id"), "role").agg(
        F.sort_array(F.collect_set(F.when(F.col("near"), F.col("other")))).alias("close"),
        F.sort_array(F.collect_set("other")).alias("every"))
    is_part = F.col("role") == "part"
    best = F.when(F.size("close") >= F.when(is_part, 1).otherwise(2), F.col("close")).otherwise(F.col("every"))
    return sets.select("id", "role", F.when(is_part, F.slice(best, 1, 1)).otherwise(best).alias("other_ids"))


def composite_links(spark: SparkSession, base: str) -> DataFrame:
    """The parts of composite items with the item they combine into, and back."""
    return link_composites(P.current(spark, base))


def signature_attribution(spark: SparkSession, base: str, signatures: DataFrame | None = None) -> DataFrame:
    """Who signed an item; a signed item gets the finish ``signed`` appended.

    Art series carry their artist's signature.  Gold-bordered memorabilia, but for number ``0b``, take it from
    ``signatures`` (``set_code``, number ``prefix``, ``signature``); without that table nothing is known of theirs.
    """
    if signatures is None:
        signatures = spark.createDataFrame([], "set_code string, prefix string, signature string")
    cur = P.with_release(spark, base, P.current(spark, base), ["set_type"]).withColumn("set_code", F.upper("set_code"))
    cur = cur.withColumn("prefix", F.regexp_extract("collector_number", "^([^0-9]*)", 1))
    signed = cur.join(signatures.dropDuplicates(["set_code", "prefix"]), ["set_code", "prefix"], "left")
    by_table = F.expr("rel_set_type = 'memorabilia' and border_color = 'gold' "
                      "and substring(collector_number, length(prefix) + 1) <> '0b'")
    name = F.when(F.col("layout") == "art_series", F.col("artist")).when(by_table, F.col("signature"))
    finishes = F.coalesce("finishes", X.empty_string_array())
    return signed.select("id", "set_code", name.alias("signature"), F.when(
        name.isNotNull(), F.array_union(finishes, F.array(F.lit("signed")))).otherwise(F.col("finishes")).alias("finishes"))


def eligibility(parts: DataFrame, conditions: dict[str, str], out: str) -> DataFrame:
    """Add a record of named conditions, each a SQL expression; the record is null unless one of them holds.

    A condition may use columns and the names of conditions before it; where it is null it doesn't hold.
    """
    judged = parts
    for name, condition in conditions.items():
        judged = judged.withColumn(name, F.coalesce(F.expr(condition), F.lit(False)))
    record = F.struct(*sorted(conditions))
    return judged.withColumn(out, F.when(F.greatest(F.lit(False), *conditions), record)).drop(*conditions)


def leadership_skills(spark: SparkSession, base: str, as_of: str = "2026-11-15") -> DataFrame:
    """Which leader-style formats each item may lead, by :data:`cardfolio.rules.LEADER_CONDITIONS`."""
    from cardfolio.plans import releases as R

    parts = I.resolve_part_fields(I.explode_parts(P.current(spark, base)))
    active = R.active_sets(spark, base, as_of).select(F.col("set_code").alias("release"),
                                                      F.lit(True).alias("is_active"))
    known = parts.withColumn("release", F.upper("set_code")).join(active, "release", "left")
    statuses = F.from_json(F.to_json("legalities"), "map<string,string>")  # formats that the feed doesn't have are null
    judged = eligibility(known.withColumn("statuses", statuses), rules.LEADER_CONDITIONS, "leadership_skills")
    return judged.select("id", "face_id", "leadership_skills")


def link_nearby(df: DataFrame, target_col: str, keys: Sequence[str] = ("set_code", "lang"), name_col: str = "name",
                number_col: str = "collector_number", id_col: str = "uuid", tolerance: int = 1) -> DataFrame:
    """Link each row to the rows named by its ``target_col`` within the same ``keys`` (release and language).

    Strict links also need the leading numbers to differ by at most
    ``tolerance``; loose links match the name alone.  A row keeps its strict
    links unless they are empty, or hold one entry while the loose links hold
    more, in which case it takes the loose links.  One equi-join on
    (keys, name) with the number rule as a residual; returns (``id_col``,
    ``links``: sorted ids).
    """
    lead = F.regexp_extract(F.col(number_col), r"^([0-9]+)", 1).try_cast("bigint")
    src = df.filter(F.col(target_col).isNotNull()).select(
        *keys, F.col(id_col).alias("_src"), F.col(target_col).alias("_target"), lead.alias("_sn"))
    dst = df.select(*[F.col(k).alias("_d_" + k) for k in keys], F.col(name_col).alias("_dname"),
                    F.col(id_col).alias("_dst"), lead.alias("_dn"))
    cond = [src[k].eqNullSafe(dst["_d_" + k]) for k in keys] + [src["_target"] == dst["_dname"]]
    j = src.join(dst, cond).filter(F.col("_src") != F.col("_dst"))
    strict = F.coalesce(F.abs(F.col("_sn") - F.col("_dn")) <= tolerance, F.lit(False))
    per = j.groupBy("_src").agg(F.array_sort(F.collect_set(F.when(strict, F.col("_dst")))).alias("_strict"),
                                F.array_sort(F.collect_set("_dst")).alias("_loose"))
    use_loose = (F.size("_strict") == 0) | ((F.size("_strict") == 1) & (F.size("_loose") > 1))
    return per.select(F.col("_src").alias(id_col),
                      F.when(use_loose, F.col("_loose")).otherwise(F.col("_strict")).alias("links"))


def inherit_from_related(df: DataFrame, names_col: str, value_col: str, name_col: str = "name",
                         donors: DataFrame | None = None) -> DataFrame:
    """Fill a null ``value_col`` from the first name in ``names_col`` (a sorted list of related names).

    The donor value of a name is its smallest non-null value among ``donors``
    (default: ``df`` itself), aggregated once per name and joined back, so a
    popular name never fans out.
    """
    d = (donors if donors is not None else df).filter(F.col(value_col).isNotNull()) \
        .groupBy(F.col(name_col).alias("_donor")).agg(F.min(value_col).alias("_inherited"))
    j = df.withColumn("_donor", F.get(F.col(names_col), 0)).join(d, "_donor", "left")
    return j.withColumn(value_col, F.coalesce(F.col(value_col), F.col("_inherited"))).drop("_donor", "_inherited")
