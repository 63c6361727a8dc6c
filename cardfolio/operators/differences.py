"""What differs between two versions of a nested value: typed rows by their schema, JSON documents by their keys."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHANGES = "array<struct<path: string, kind: string, old_value: string, new_value: string>>"
DIFFERENCES = "array<struct<path: string, kind: string>>"


def value_json(value: Column) -> Column:
    """A value of any type as JSON with all its fields; null stays null."""
    listed = F.to_json(F.array(value), {"ignoreNullFields": "false"})  # only lists, maps and structs have a JSON form
    return F.when(value.isNotNull(), listed.substr(F.lit(2), F.length(listed) - 2))


def changes(old: Column, new: Column, kind: T.DataType, path: Column) -> Column:
    """The differences between two values of one type, each with the path at which it lies.

    Structs compare field by field and lists by position.  Lists of different length also give a ``length`` change.
    A null against a list or struct is one change of kind ``value``; two nulls are equal.
    """
    def change(name: str, before: Column, after: Column) -> Column:
        return F.array(F.struct(path.alias("path"), F.lit(name).alias("kind"), before.alias("old_value"), after.alias("new_value")))

    none = F.array().cast(CHANGES)
    replaced = change("value", value_json(old), value_json(new))
    if isinstance(kind, T.StructType):
        inside = F.concat(none, *[changes(old[f.name], new[f.name], f.dataType, F.concat(path, F.lit(f".{f.name}"))) for f in kind])
    elif isinstance(kind, T.ArrayType):
        common = F.least(F.size(old), F.size(new))
        pairs = F.zip_with(F.slice(old, F.lit(1), common), F.slice(new, F.lit(1), common),
                           lambda before, after: F.struct(before.alias("old"), after.alias("new")))
        items = F.transform(pairs, lambda pair, i: changes(
            pair["old"], pair["new"], kind.elementType, F.concat(path, F.lit("["), i.cast("string"), F.lit("]"))))
        length = change("length", F.size(old).cast("string"), F.size(new).cast("string"))
        inside = F.concat(F.when(F.size(old) != F.size(new), length).otherwise(none), F.flatten(items))
    else:
        return F.when(old.eqNullSafe(new), none).otherwise(replaced)
    return F.when(old.isNull() & new.isNull(), none).when(old.isNull() | new.isNull(), replaced).otherwise(inside)


def version_changes(versions: DataFrame, key: str, time: str) -> DataFrame:
    """What changed in each version of a row since the one before it: ``key``, ``time``, path, kind, old and new value.

    The versions of a key are ordered by ``time``; rows equal in both are copies of one version.  All other columns are
    compared; maps can't be.  One shuffle by key, with no list of a key's versions in memory.
    """
    compared = [f for f in versions.schema if f.name not in (key, time)]
    state = F.struct(F.col(time).alias("time"), F.struct(*[F.col(f"`{f.name}`") for f in compared]).alias("row"))
    steps = versions.select(key, time, state.alias("new"), F.lag(state).over(Window.partitionBy(key).orderBy(time)).alias("old"))
    found = F.concat(*[changes(F.col("old.row")[f.name], F.col("new.row")[f.name], f.dataType, F.lit(f.name)) for f in compared])
    return steps.filter("old.time <> new.time").select(key, time, F.inline(found))


def document_differences(expected: str | None, actual: str | None) -> list[tuple[str, str]]:
    """(path, kind) of each difference between two JSON texts; a missing document differs at the empty path."""
    if expected is None or actual is None:
        return [] if expected == actual else [("", "extra" if expected is None else "missing")]
    found, pairs = [], [("", json.loads(expected), json.loads(actual))]
    while pairs:
        path, old, new = pairs.pop()
        if isinstance(old, dict) and isinstance(new, dict):
            for name in old.keys() | new.keys():
                below = f"{path}.{name}" if path else name
                if name in old and name in new:
                    pairs.append((below, old[name], new[name]))
                else:
                    found.append((below, "missing" if name in old else "extra"))
        elif isinstance(old, list) and isinstance(new, list):
            if len(old) != len(new):
                found.append((path, "length"))
            pairs.extend((f"{path}[{i}]", *both) for i, both in enumerate(zip(old, new)))
        elif {type(old), type(new)} == {int, str} and str(old) == str(new):
            found.append((path, "type"))
        elif old != new or isinstance(old, bool) != isinstance(new, bool):
            found.append((path, "value"))
    return found


def diff_documents(expected: DataFrame, actual: DataFrame, key: str, document: str) -> DataFrame:
    """Differences between two tables of JSON documents, one for each key: ``key``, path, kind.

    Kinds: ``missing`` or ``extra`` for a key of only one side, not followed further; ``length`` for lists, whose common
    positions are compared as well; ``type`` where a whole number became text or the reverse; ``value`` for the rest.
    The order of keys doesn't matter.  Only documents whose texts differ are parsed.
    """
    compare = F.udf(document_differences, DIFFERENCES, useArrow=True)
    both = expected.select(key, F.col(document).alias("expected_")).join(
        actual.select(key, F.col(document).alias("actual_")), key, "full")
    differing = both.filter(~F.col("expected_").eqNullSafe(F.col("actual_")))
    return differing.select(key, F.explode(compare("expected_", "actual_")).alias("d")).select(key, "d.path", "d.kind")
