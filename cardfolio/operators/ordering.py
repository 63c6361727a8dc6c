"""Ordering operators: natural collector-number order, top-1 per key and skew-safe ranks.

A rank within a group is the textbook ``row_number`` window, but a window
puts a whole group into one task, and one release can hold a large share of
all rows.  ``rank_within_groups`` instead range-partitions on (group, order
key), so a hot group is split over many tasks, numbers rows inside each
partition, and adds each partition's offset from a small per-(partition,
group) count table.  That costs one range shuffle, one checkpoint of the
tagged rows (so both reads of them agree) and one small aggregate, and no
task ever holds more than one range partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardfolio.session import cut_lineage

# Row-number bits used by monotonically_increasing_id inside one partition.
_ROW_BITS = 33


def keep_best(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Top 1 per key under a total order; Spark limits each group map-side before the shuffle."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def rank_within_groups(df: DataFrame, group: Sequence[str], order: Sequence[str], out: str = "rank",
                       num_partitions: int | None = None) -> DataFrame:
    """1-based position of each row in ``order`` within ``group`` (row-number semantics).

    ``order`` must be a total order (end it with a unique column) so that the
    numbering is reproducible when a lost partition is recomputed.  ``group``
    may be empty for a global rank.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group, *order]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    # The tags are frozen by a checkpoint: the counts and the rows below read the same partitions even when
    # range bounds (sampled from the input) would differ between two evaluations or after a lost executor.
    tagged = cut_lineage(ranged.withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}))
    grp_cols = list(group)
    counts = tagged.groupBy("_pid", *grp_cols).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.partitionBy(*grp_cols).orderBy("_pid") if grp_cols else Window.orderBy("_pid")
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per (input partition, group) that occurs: partitions + groups rows, never one per row.  With few
    # groups adaptive execution measures it as small and broadcasts it; with many it is an ordinary join.
    offsets = offsets.select(F.col("_pid").alias("_opid"), *[F.col(g).alias("_og_" + g) for g in grp_cols],
                             "_first", "_offset")
    cond = [tagged["_pid"] == offsets["_opid"]] + [tagged[g].eqNullSafe(offsets["_og_" + g]) for g in grp_cols]
    joined = tagged.join(offsets, cond)
    return joined.withColumn(out, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint")) \
        .drop("_pid", "_mid", "_first", "_offset", "_opid", *["_og_" + g for g in grp_cols])


def dense_rank_within_groups(df: DataFrame, group: Sequence[str], order: Sequence[str], out: str = "rank") -> DataFrame:
    """Dense rank over distinct ``order`` keys within ``group``, skew-safe.

    Distinct keys are ranked once with :func:`rank_within_groups` and joined
    back on the key (null-safe: a null key part still matches), so equal keys
    share one rank.
    """
    cols = [*group, *order]
    keys = df.select(*cols).distinct()
    ranked = rank_within_groups(keys, group, order, out).select(*[F.col(c).alias("_r_" + c) for c in cols], out)
    cond = [df[c].eqNullSafe(ranked["_r_" + c]) for c in cols]
    return df.join(ranked, cond).drop(*["_r_" + c for c in cols])


def running_sum_within_groups(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, out: str,
                              num_partitions: int | None = None) -> DataFrame:
    """Running sum of ``value`` in ``order`` within ``group`` (the current row included), skew-safe.

    Rows are range-partitioned on (group, order) as in
    :func:`rank_within_groups`; each partition's slice of a group gets a
    local running sum (a window over that slice only, so bounded by one
    range partition), and each slice adds the totals of the group's earlier
    slices.  ``order`` must be a total order.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group, *order]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = cut_lineage(ranged.withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}))
    slice_w = Window.partitionBy("_pid", *group).orderBy("_mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.withColumn("_local", F.sum(value).over(slice_w))
    grp_cols = list(group)
    totals = tagged.groupBy("_pid", *grp_cols).agg(F.sum(value).alias("_t"))
    w = Window.partitionBy(*grp_cols).orderBy("_pid") if grp_cols else Window.orderBy("_pid")
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_t").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                                                      F.lit(0)))
    offsets = offsets.select(F.col("_pid").alias("_opid"), *[F.col(g).alias("_og_" + g) for g in grp_cols], "_offset")
    cond = [local["_pid"] == offsets["_opid"]] + [local[g].eqNullSafe(offsets["_og_" + g]) for g in grp_cols]
    return local.join(offsets, cond).withColumn(out, F.col("_offset") + F.col("_local")) \
        .drop("_pid", "_mid", "_local", "_offset", "_opid", *["_og_" + g for g in grp_cols])
