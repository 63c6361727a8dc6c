"""Incremental price ingest with Structured Streaming.

Landed quote files are read as a stream.  Each micro-batch is parsed with
the same rules as the batch job (:func:`cardfolio.plans.prices.typed_quotes`)
and folded into a streaming aggregation keyed by (provider, source id,
finish, kind, quote date) that keeps the quote with the greatest receipt
time, ties to the greater price.  The state store holds the current best
quote of every key, so a quote that arrives days late still competes with
what is stored; nothing is dropped for lateness, and there is no watermark.

Output mode ``update`` emits, per micro-batch, only the keys whose best
quote changed.  ``foreachBatch`` writes them to ``<table>/updates/batch_id=N``
with overwrite, so a batch replayed after a restart rewrites its own folder
and is never counted twice.  The current table is the latest update per key
(:func:`current_quotes`); :func:`compact` folds the updates into one
snapshot folder when they pile up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardfolio.plans.prices import QUOTE_COLUMNS, QUOTE_KEY, typed_quotes
from cardfolio.session import work_dir
from cardfolio.sources.tables import SCHEMAS, table_path


def quote_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                 file_pattern: str | None = None) -> DataFrame:
    """Landed quote files (Parquet, the landed schema) in folder ``source`` as a stream.

    ``file_pattern`` keeps only matching file names (a glob), for a folder
    that also holds other tables.
    """
    reader = spark.readStream.schema(SCHEMAS["price_feed"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(source)


STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def best_quote_updates(stream: DataFrame, retention_days: int | None = None) -> DataFrame:
    """Streaming aggregate: per quote key, the quote with the greatest ``received_at`` (ties: greater price).

    With ``retention_days`` a watermark on the quote date lets Spark drop the
    state of quote dates that are that many days older than the newest date
    seen; quotes arriving later than that are then ignored.  The default keeps
    every key, so nothing is dropped for lateness.
    """
    valid = typed_quotes(stream).filter(F.col("price").isNotNull())
    if retention_days is not None:
        valid = valid.withColumn("quote_day", F.col("quote_date").cast("timestamp")) \
            .withWatermark("quote_day", f"{int(retention_days)} days")
    best = F.max_by(F.struct("price", "currency", "received_at"), F.struct("received_at", "price"))
    keys = [*QUOTE_KEY, "quote_day"] if retention_days is not None else QUOTE_KEY
    return valid.groupBy(*keys).agg(best.alias("_v")).select(*QUOTE_KEY, "_v.price", "_v.currency", "_v.received_at")


def _writer(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select(*QUOTE_COLUMNS).write.mode("overwrite")
         .parquet(f"{table.rstrip('/')}/updates/batch_id={batch_id}"))
    return write


def start_ingest(spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True,
                 max_files_per_trigger: int | None = None, processing_time: str | None = None,
                 file_pattern: str | None = None, retention_days: int | None = None) -> StreamingQuery:
    """Start the ingest from ``source`` into ``table``; progress and state live in ``checkpoint``.

    ``available_now`` processes what has landed and stops; otherwise the query
    keeps running with the given ``processing_time`` trigger.  The state
    (one best quote per key) is kept in the RocksDB state store, on local disk
    with its changes checkpointed, unless the session already names a store;
    a new query takes the store named at its first start.
    """
    if not spark.conf.get(STATE_STORE_PROVIDER, None):
        spark.conf.set(STATE_STORE_PROVIDER, ROCKSDB_PROVIDER)
    updates = best_quote_updates(quote_stream(spark, source, max_files_per_trigger, file_pattern), retention_days)
    w = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(_writer(table)))
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def current_quotes(spark: SparkSession, table: str) -> DataFrame:
    """The current quote table: per key, the row of the latest batch that updated it."""
    root = table.rstrip("/")
    schema = ", ".join(f"{c} {t}" for c, t in (
        ("provider", "string"), ("source_id", "string"), ("finish", "string"), ("price_kind", "string"),
        ("quote_date", "date"), ("price", "double"), ("currency", "string"), ("received_at", "timestamp")))
    updates = spark.read.schema(schema + ", batch_id bigint").parquet(f"{root}/updates")
    w = F.max_by(F.struct(*[c for c in QUOTE_COLUMNS if c not in QUOTE_KEY]), "batch_id")
    return updates.groupBy(*QUOTE_KEY).agg(w.alias("_v")).select(*QUOTE_KEY, "_v.*")


def compact(spark: SparkSession, table: str, out: str) -> None:
    """Write the current quotes as one snapshot table at ``out`` (a new folder; the updates stay as they are)."""
    current_quotes(spark, table).write.mode("overwrite").parquet(out)


def price_feed_streaming(spark: SparkSession, base: str) -> DataFrame:
    """Stream the landed price feed of ``base`` into a fresh quote table, restart once, read the table.

    The second start resumes from the checkpoint: no new file has landed, so
    it processes nothing and the table is unchanged.
    """
    root = work_dir(spark, "quote-stream")
    folder, name = table_path(base, "price_feed").rsplit("/", 1)
    source = f"{folder}/{{{name}}}"  # this pattern matches one file as well as a folder of part files
    for _ in range(2):
        start_ingest(spark, source, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return current_quotes(spark, f"{root}/table")
