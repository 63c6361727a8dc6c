"""JSON inputs: bulk feeds as NDJSON or one top-level array, vendor API payloads, and data-keyed objects.

All of them are parsed by Spark's JSON reader or ``from_json`` against an
explicit schema, so a file is split across tasks (NDJSON) and a drifting feed
fails or is quarantined at read time, not deep inside a plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"


def read_feed(spark: SparkSession, path: str, schema: T.StructType | str, array_file: bool = False,
              tolerate_bad_records: bool = False, string_columns: Sequence[str] = ()) -> DataFrame:
    """Read a landed JSON feed: NDJSON (one object per line) or one top-level array per file.

    Plain and gzip files are read alike (by extension) and blank lines are
    skipped.  ``string_columns`` are read as text whatever their JSON type
    (ids that are sometimes numbers).  With ``tolerate_bad_records`` a line
    that does not parse is kept with null fields and its raw text in
    ``_corrupt_record``; otherwise it fails the read.  An array file is one
    record stream per file (``multiLine``), so such files are not split.
    """
    st = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    fields = [T.StructField(f.name, T.StringType(), f.nullable) if f.name in string_columns else f for f in st.fields]
    if tolerate_bad_records:
        fields.append(T.StructField(CORRUPT_COLUMN, T.StringType(), True))
    reader = spark.read.schema(T.StructType(fields)).option("multiLine", array_file)
    if tolerate_bad_records:
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
    else:
        reader = reader.option("mode", "FAILFAST")
    return reader.json(path)


def unpack_responses(df: DataFrame, json_col: str, path: str, schema: str, keep: Sequence[str] = ()) -> DataFrame:
    """Landed API payloads to typed rows: the list at ``path`` (``a.b``) of each payload, one row per element.

    ``schema`` is the payload's schema; a payload that does not parse, or has
    no list there, gives no rows.  Prices in the elements can then be read
    with :func:`cardfolio.functions.expressions.parse_money`.
    """
    parsed = df.select(*keep, F.from_json(F.col(json_col), schema).alias("_p"))
    return parsed.select(*keep, F.inline(F.col("_p." + path)))


def keyed_json_rows(df: DataFrame, json_col: str, key_names: Sequence[str], value_type: str = "string",
                    keep: Sequence[str] = (), first_of_list: bool = False) -> DataFrame:
    """Flatten objects whose keys are data, such as ``{id: {side: uuid}}``, into one row per leaf.

    ``key_names`` names the levels (outermost first); the JSON is parsed into
    nested maps and exploded one level at a time.  With ``first_of_list``
    each leaf is a list and only its first element is kept.
    """
    leaf = f"array<{value_type}>" if first_of_list else value_type
    map_type = leaf
    for _ in key_names:
        map_type = f"map<string, {map_type}>"
    out = df.select(*keep, F.from_json(F.col(json_col), map_type).alias("_v"))
    done: list[str] = []
    for name in key_names:
        out = out.select(*keep, *done, F.explode(F.col("_v")).alias(name, "_v"))
        done.append(name)
    value = F.get(F.col("_v"), 0) if first_of_list else F.col("_v")
    return out.select(*keep, *done, value.alias("value"))
