"""A declared row model: which values must be there and which are allowed, at any depth of a row."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Rule(NamedTuple):
    """A value's path and what it must fulfil: ``required`` (not null), or ``allowed`` with the values it may take.

    A path through a list means each of its elements, and ``allowed`` tests the elements of a list.
    """

    path: str
    reason: str
    values: tuple = ()


def breaks(value: Column, kind: T.DataType, steps: Sequence[str], rule: Rule) -> Column:
    """Whether any value that lies ``steps`` below ``value`` breaks the rule; never null."""
    if isinstance(kind, T.ArrayType) and (steps or rule.reason == "allowed"):
        found = F.exists(value, lambda item: breaks(item, kind.elementType, steps, rule))
        return F.coalesce(found, F.lit(False))
    if steps:
        return breaks(value[steps[0]], kind[steps[0]].dataType, steps[1:], rule)
    if rule.reason == "required":
        return value.isNull()
    return F.coalesce(~value.isin(*rule.values), F.lit(False))


def rejected_rows(df: DataFrame, model: Sequence[Rule]) -> DataFrame:
    """The rows that break a rule, whole in ``row``, with all their ``reasons`` (path and reason)."""
    reasons = []
    for rule in model:
        name, *steps = rule.path.split(".")
        reason = F.struct(F.lit(rule.path).alias("path"), F.lit(rule.reason).alias("reason"))
        reasons.append(F.when(breaks(F.col(f"`{name}`"), df.schema[name].dataType, steps, rule), reason))
    return df.select(F.array_distinct(F.array_compact(F.array(*reasons))).alias("reasons"), F.struct("*").alias("row")).filter(
        F.size("reasons") > 0)


def quarantine(df: DataFrame, model: Sequence[Rule], path: str) -> DataFrame:
    """Store the rejected rows at ``path`` and count them by reason; path ``*`` counts the rows that break any rule.

    The table is read once; the counts come from the stored rows.
    """
    rejected_rows(df, model).write.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    by_reason = stored.select(F.explode("reasons").alias("r")).groupBy("r.path", "r.reason").agg(F.count(F.lit(1)).alias("n_rows"))
    return by_reason.unionByName(stored.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("*").alias("path"), F.lit("rejected").alias("reason"), "n_rows"))
