"""The daily price job, day after day: each run stores its own day and removes those that have expired.

The history has one folder a day.  A run writes the folder of its day anew and deletes expired ones, and touches no other, so
that its work doesn't grow with the history, and a run that was stopped is repeated without harm.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardfolio.plans.prices import cutoff_date, read_history, todays_prices, write_history
from cardfolio.session import work_dir
from cardfolio.sources.tables import SCHEMAS, Tables


class DayStore:
    """A price history by day, in a folder that it makes for itself."""

    def __init__(self, spark: SparkSession, history: DataFrame):
        self.spark, self.path = spark, f"{work_dir(spark, 'daily-prices')}/history"
        write_history(history, self.path)

    def _folder(self, day: str = ""):
        """Spark's file system, and the folder of a day or of the whole history."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/price_date={day}" if day else self.path)
        return path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()), path

    def days(self) -> list[str]:
        """The days that are stored, in order, by the names of their folders."""
        files, path = self._folder()
        names = [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
        return sorted(name.removeprefix("price_date=") for name in names if name.startswith("price_date="))

    def replace(self, day: str, rows: DataFrame | None) -> None:
        """Store ``rows`` in place of what the day holds; without rows it ends up empty."""
        if rows is None:
            self.remove(day)
        else:
            rows.drop("price_date").write.mode("overwrite").parquet(f"{self.path}/price_date={day}")

    def remove(self, day: str) -> None:
        """Delete the folder of a day, if there is one."""
        files, path = self._folder(day)
        files.delete(path, True)

    def read(self) -> DataFrame:
        return read_history(self.spark, self.path)


def run_day(store: DayStore, day: str, rows: DataFrame | None, keep_days: int = 90) -> list[str]:
    """Store one day and remove the days more than ``keep_days`` before it, which are returned."""
    store.replace(day, rows)
    expired = [stored for stored in store.days() if stored < cutoff_date(day, keep_days)]
    for stored in expired:
        store.remove(stored)
    return expired


def run_days(store: DayStore, prices: DataFrame, days: Sequence[str], keep_days: int = 90) -> DataFrame:
    """Run ``days`` in turn, each with its rows of ``prices``; one row per run tells what it stored and removed."""
    spark, landed = store.spark, f"{work_dir(store.spark, 'landed-prices')}/days"
    write_history(prices, landed)
    counts = read_history(spark, landed).groupBy("price_date").agg(F.count(F.lit(1)).alias("n")).collect()  # calendar days
    n_rows, told = {row.price_date: row.n for row in counts}, []
    for day in sorted(days):
        rows = spark.read.schema(SCHEMAS["price_archive"]).parquet(f"{landed}/price_date={day}") if day in n_rows else None
        removed = run_day(store, day, rows, keep_days)
        told.append((day, n_rows.get(day, 0), len(store.days()), removed))
    return spark.createDataFrame(told, "run_date string, n_rows bigint, n_days bigint, removed_days array<string>")


def daily_price_runs(spark: SparkSession, base: str) -> DataFrame:
    """Run the price job for every day with landed quotes, from the landed archive on."""
    t = Tables(spark, base)
    days = t.price_feed.select(F.date_format("quote_date", "yyyy-MM-dd").alias("day")).distinct().collect()  # calendar days
    return run_days(DayStore(spark, t.price_archive), todays_prices(spark, base), [row.day for row in days])
