"""Exact deduplication of documents as a stateful stream.

The stream keeps one state row per distinct text, on disk and for good: the text's digest, the document that stays,
where its content lies, and how many copies there were.  Files that land later meet the state of earlier ones.  Only the
best row of a text leaves each task, so a text with very many copies is no hot key.  Texts that met an equal digest are
then compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardfolio.llm.common import documents, unused_name
from cardfolio.session import FREE_SHUFFLES, session_settings, work_dir
from cardfolio.sources.tables import SCHEMAS, table_path

#: Characters that don't count when texts are compared.
BLANKS = " \t\n\x0b\x0c\r"
#: State lies on disk, and an executor holds the files of a partition only while it works on it.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def bare(text: Column) -> Column:
    """The text without its blanks; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), BLANKS, "")


def digest(text: Column) -> Column:
    """SHA-256 of the bare text as lower-case hexadecimal digits."""
    return F.sha2(bare(text), 256)


def update_text_state(spark: SparkSession, source: str, state: str) -> None:
    """Stream the document files in ``source`` that are new since the last call into the state kept in ``state``.

    ``source`` is a Parquet file or a folder of them.  A call that was stopped goes on where it was when repeated.
    """
    folder, name = source.rstrip("/").rsplit("/", 1)
    landed = spark.readStream.schema(SCHEMAS["documents"]).parquet(f"{folder}/{{{name}}}")  # matches a file or a folder
    rows = landed.select(
        digest(F.col("text")).alias("digest"), F.coalesce(F.char_length("text"), F.lit(0)).alias("n_points"),
        (-F.col("doc_id")).alias("order"), F.col("_metadata.file_path").alias("file"))
    texts = rows.groupBy("digest").agg(F.max(F.struct("n_points", "order", "file")).alias("best"),
                                       F.count(F.lit(1)).alias("copies"))

    def store(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{state}/texts/batch={batch}")

    with session_settings(spark, STATE_SETTINGS | FREE_SHUFFLES):
        (texts.writeStream.outputMode("update").foreachBatch(store).trigger(availableNow=True)
         .option("checkpointLocation", f"{state}/progress").start().awaitTermination())


def read_text_state(spark: SparkSession, state: str) -> DataFrame:
    """One row per distinct text: ``digest``, ``keep_id``, ``file`` that holds the kept text, and ``group_size``."""
    schema = "digest string, best struct<n_points: int, order: bigint, file: string>, copies bigint, batch bigint"
    stored = spark.read.schema(schema).option("basePath", f"{state}/texts").parquet(f"{state}/texts")
    latest = stored.groupBy("digest").agg(F.max_by(F.struct("best", "copies"), "batch").alias("now"))
    return latest.select("digest", (-F.col("now.best.order")).alias("keep_id"), F.col("now.best.file").alias("file"),
                         F.col("now.copies").alias("group_size"))


def compare_in_full(docs: DataFrame) -> None:
    """Raise an error if two different texts share a digest.

    Each task first drops its own repeats, and texts go to tasks by digest and text together.
    """
    texts = docs.select(digest(F.col("text")).alias("digest"), bare(F.col("text")).alias("bare")).distinct()
    with session_settings(docs.sparkSession, FREE_SHUFFLES):
        mixed = texts.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").head(1)
    if mixed:
        raise ValueError(f"Different texts have the digest {mixed[0].digest}")


def mark_copies(docs: DataFrame, texts: DataFrame, prefix: str = "") -> DataFrame:
    """Every row with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, from the state of distinct texts.

    ``prefix`` goes before these names.  Other columns stay, but for those of the same names, which are replaced.  Rows
    that repeat an id with the same text are marked alike.
    """
    keep_id, group_size, kept, text_sha256 = names = [f"{prefix}{x}" for x in (
        "keep_id", "group_size", "kept", "text_sha256")]
    rows = docs.drop(*names).withColumn(text_sha256, digest(F.col("text")))
    state = texts.select(F.col("digest").alias(text_sha256), F.col("keep_id").alias(keep_id),
                         F.col("group_size").alias(group_size))
    return rows.join(state, text_sha256).withColumn(kept, F.col("doc_id").eqNullSafe(F.col(keep_id)))


def keep_one_of_each(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """The documents that stay, from the state of distinct texts, with their own columns alone.

    Of rows that repeat an id with the same text, the longest stays.  Rows meet the state by id and digest together, so the
    copies of one text spread over tasks, and texts are shuffled once.
    """
    owner, text_digest, place = (unused_name(docs, name) for name in ("owner", "text_digest", "place"))

    def known(doc_id: str) -> Column:
        return F.coalesce(F.col(doc_id).cast("string"), F.lit(""))  # no id is empty, so null ids meet each other

    rows = docs.withColumn(owner, known("doc_id")).withColumn(text_digest, digest(F.col("text")))
    kept = rows.join(texts.select(known("keep_id").alias(owner), F.col("digest").alias(text_digest)), [owner, text_digest], "left_semi")
    repeats = Window.partitionBy(owner, text_digest).orderBy(F.char_length("text").desc(), "text")
    return kept.withColumn(place, F.row_number().over(repeats)).filter(F.col(place) == 1).select(docs.columns)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of all with the same text, blanks aside: the longest, then the first."""
    state = work_dir(spark, "text-state")
    update_text_state(spark, table_path(folder, "documents"), state)
    docs = documents(spark, folder)
    compare_in_full(docs)
    marked = mark_copies(docs.select("doc_id", "text"), read_text_state(spark, state))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
