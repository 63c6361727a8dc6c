"""Data-quality operators: schema contracts, output manifests, manifest regressions and keyed diffs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _kind(t: T.DataType) -> str:
    if isinstance(t, T.NumericType):
        return "numeric"
    return t.typeName()


def check_contract(df: DataFrame, required: list[tuple[str, str]], name_col: str = "name") -> DataFrame:
    """Schema findings (missing, mistyped, extra columns) plus the count of rows a row model rejects.

    Schema findings come from ``df.schema`` at plan time; the rejected-row
    count is one aggregate over the table.
    """
    spark = df.sparkSession
    have = {f.name: f.dataType for f in df.schema.fields}
    req = dict(required)
    findings = []
    for col, typ in required:
        if col not in have:
            findings.append((col, "missing"))
        else:
            want = _kind(T._parse_datatype_string(typ)) if typ != "struct" else "struct"
            if _kind(have[col]) != want:
                findings.append((col, "type"))
    findings += [(c, "extra") for c in have if c not in req]
    schema_rows = spark.createDataFrame(findings, "column string, issue string").withColumn("n", F.lit(0).cast("bigint"))
    rejected = df.agg(F.count_if(F.col(name_col).isNull() | (F.trim(F.col(name_col)) == "")).cast("bigint").alias("n")) \
        .select(F.lit(name_col).alias("column"), F.lit("rejected_rows").alias("issue"), "n")
    return schema_rows.unionByName(rejected)


def compare_manifests(previous: DataFrame, current: DataFrame, size_warn: float = 0.02, size_fail: float = 0.10,
                      count_warn: float = 0.01, count_fail: float = 0.05) -> DataFrame:
    """Per key: ``fail`` if missing; size or count drops warn or fail at the thresholds (inclusive);
    growth and zero baselines are ``ok``; keys only in ``current`` are ``new``."""
    p = previous.select("key", F.col("size").alias("ps"), F.col("count").alias("pc"))
    c = current.select("key", F.col("size").alias("cs"), F.col("count").alias("cc"))
    j = p.join(c, "key", "full")

    def drop(prev: str, cur: str) -> F.Column:
        return F.when(F.col(prev) > 0, (F.col(prev) - F.col(cur)) / F.col(prev)).otherwise(F.lit(0.0))

    sd, cd = drop("ps", "cs"), drop("pc", "cc")
    status = (F.when(F.col("ps").isNull() & F.col("pc").isNull(), F.lit("new"))
              .when(F.col("cs").isNull() & F.col("cc").isNull(), F.lit("fail"))
              .when((sd >= size_fail) | (cd >= count_fail), F.lit("fail"))
              .when((sd >= size_warn) | (cd >= count_warn), F.lit("warn"))
              .otherwise(F.lit("ok")))
    return j.select("key", status.alias("status"))


def diff_datasets(expected: DataFrame, actual: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """One row per difference: missing and extra keys (field ``*``) and per-field value mismatches.

    Lists compare by position and nulls compare equal (``eqNullSafe``).  One
    full outer join on the key.
    """
    e = expected.select(F.col(key).alias("_k"), *[F.col(f).alias("e_" + f) for f in fields], F.lit(True).alias("_e"))
    a = actual.select(F.col(key).alias("_k"), *[F.col(f).alias("a_" + f) for f in fields], F.lit(True).alias("_a"))
    j = e.join(a, "_k", "full")
    rows = [F.when(F.col("_a").isNull(), F.struct(F.lit("*").alias("field"), F.lit("missing").alias("kind"))),
            F.when(F.col("_e").isNull(), F.struct(F.lit("*").alias("field"), F.lit("extra").alias("kind")))]
    both = F.col("_e").isNotNull() & F.col("_a").isNotNull()
    rows += [F.when(both & ~F.col("e_" + f).eqNullSafe(F.col("a_" + f)),
                    F.struct(F.lit(f).alias("field"), F.lit("value").alias("kind"))) for f in fields]
    out = j.select(F.col("_k").alias(key), F.explode(F.filter(F.array(*rows), lambda r: r.isNotNull())).alias("d"))
    return out.select(key, "d.field", "d.kind")


EXCLUDED_FILES = r"(\.log|\.sha256|\.md5|\.crc|_SUCCESS)$"


def plain_path(path: F.Column) -> F.Column:
    """A file's path, written alike for local files whichever reader gave it."""
    return F.regexp_replace(path, "^file:/+", "/")


def build_manifest(spark: SparkSession, path: str, records: list[DataFrame]) -> DataFrame:
    """Path, size, SHA-256 and number of records of every output file under ``path`` (logs and hash files excluded).

    ``records`` are tables read from these files, one row per record, by which each file's records are counted.  A file
    is hashed by one task, so writers must keep part files under 2 GB.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    files = files.filter(~F.col("path").rlike(EXCLUDED_FILES) & ~F.col("path").contains("/."))
    names = [table.select(F.col("_metadata.file_path").alias("path")) for table in records]
    counts = reduce(DataFrame.unionByName, names).groupBy(plain_path(F.col("path")).alias("path")).agg(
        F.count(F.lit(1)).alias("n_records"))
    hashed = files.select(plain_path(F.col("path")).alias("path"), F.col("length").alias("size_bytes"),
                          F.sha2(F.col("content"), 256).alias("sha256"))
    return hashed.join(counts, "path", "left").select("path", "size_bytes", "sha256",
                                                      F.coalesce("n_records", F.lit(0)).alias("n_records"))
