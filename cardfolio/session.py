"""Spark session helpers.

``build_session`` gives a session configured the way the jobs expect: UTC
time zone, adaptive query execution with skew-join splitting, and no web UI;
``scale_conf`` sizes shuffle and scan partitions for the input at hand.
``checkpoint_dir`` reads the shared checkpoint folder from the session, so
that lineage can be cut with ``DataFrame.checkpoint`` on storage every executor
sees.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


#: Shuffle files go as soon as the result of their query is stored.  Without it they stay until the driver happens to collect
#: its garbage, and the disks hold those of a whole job at once.
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Set session settings for the jobs that run inside, and put back what was there."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value else spark.conf.unset(key)


def scale_conf(input_bytes: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Partition settings for a run over ``input_bytes`` of landed data.

    Shuffles start with about one partition per ``partition_bytes`` of input
    (at least 200) and
    adaptive execution merges them towards ``partition_bytes`` when the data
    after filters and projections is smaller.  Scans split files at the same
    size, and a shuffle partition four times that size counts as skewed and is
    split in joins.
    """
    n = max(200, -(-int(input_bytes) // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(n),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "cardfolio", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the catalog defaults, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), if set."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
    return value or None


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for the files one job run writes.

    It lives under the shared ``spark.checkpoint.dir``.  Only a session whose
    master is ``local`` (one machine) may fall back to a fresh temporary folder
    when no checkpoint folder is set; on a cluster that is an error.
    """
    import tempfile
    import uuid

    root = checkpoint_dir(spark)
    if root:
        return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix=f"cardfolio-{name}-")
    raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")


@contextmanager
def scratch_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A folder as :func:`work_dir` gives, for files that are needed inside alone: it is deleted afterwards."""
    path = work_dir(spark, name)
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def cut_lineage(df):
    """Materialise ``df`` as a Parquet table in a fresh folder of the shared work area and read it back.

    Iterative jobs call this once per round, and multi-use intermediates once,
    so plans and lineage stay short and a lost executor recomputes from the
    stored table, not from the first round.  A written table costs one pass
    over the data (``DataFrame.checkpoint`` without a cache computes the plan
    twice: once for the action, once to write).  Without
    ``spark.checkpoint.dir`` only a local session may use a temporary folder.
    """
    spark = df.sparkSession
    path = work_dir(spark, "stage")
    with session_settings(spark, FREE_SHUFFLES):
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
