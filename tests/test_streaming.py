"""Streaming quote ingest: the final table equals the batch job, across out-of-order files and a restart."""

from __future__ import annotations

import datetime as dt
import os

from cardfolio.plans import prices as PR
from cardfolio.sources.tables import SCHEMAS
from cardfolio.streaming import quotes as Q

from helpers import sorted_rows


def quote(source_id, day, received_day, price_text, sub_type="Normal", kind="retail", provider="northmarket",
          cents=None):
    return (provider, source_id, sub_type, kind, price_text, cents, 1, "USD", dt.date(2026, 12, day),
            dt.datetime(2026, 12, received_day, 12, 0, 0))


def test_stream_equals_batch_after_restart(spark, tmp_path):
    # made-up landed quotes: repeats, a corrected re-send, a late row, unparseable text and integer cents
    batches = [
        [quote("1", 1, 1, "1.00"), quote("1", 1, 1, "1.00"), quote("2", 1, 1, "N/A")],
        [quote("1", 1, 3, "$1,100.50"), quote("3", 2, 2, " 3.10 ", sub_type=" foil ")],
        [quote("3", 2, 12, "2.00", sub_type="FOIL"),                        # arrives ten days late, still counts
         quote("p1", 2, 2, None, provider="pennypool", cents=250), quote("p2", 2, 2, None, provider="pennypool", cents=0)],
        [quote("1", 1, 2, "9.99")],                                         # older receipt: loses
    ]
    src = tmp_path / "landed"
    src.mkdir()
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")

    def land(i):
        spark.createDataFrame(batches[i], SCHEMAS["price_feed"]).coalesce(1).write.parquet(str(src / f"batch{i}"))
        for f in os.listdir(src / f"batch{i}"):
            if f.endswith(".parquet"):
                os.rename(src / f"batch{i}" / f, src / f"q{i}.parquet")

    land(3)
    land(0)
    Q.start_ingest(spark, str(src), table, checkpoint, file_pattern="*.parquet").awaitTermination()
    land(2)
    land(1)
    for _ in range(2):  # restart, then restart again with nothing new
        Q.start_ingest(spark, str(src), table, checkpoint, file_pattern="*.parquet").awaitTermination()
    got = Q.current_quotes(spark, table).select(*PR.QUOTE_COLUMNS)
    feed = spark.createDataFrame([r for b in batches for r in b], SCHEMAS["price_feed"])
    want = PR.parse_quotes(feed)
    assert sorted_rows(got.collect()) == sorted_rows(want.collect())
    prices = {(r.source_id, r.finish): r.price for r in got.collect()}
    assert prices == {("1", "normal"): 1100.5, ("3", "foil"): 2.0, ("p1", "normal"): 2.5}


def test_stream_uses_rocksdb_state_and_optional_retention(spark, tmp_path):
    src = tmp_path / "landed"
    rows = [quote("1", 1, 1, "1.00"), quote("1", 1, 3, "2.00"), quote("2", 20, 21, "5.00")]
    spark.createDataFrame(rows, SCHEMAS["price_feed"]).coalesce(1).write.parquet(str(src))
    table = str(tmp_path / "table")
    Q.start_ingest(spark, str(src), table, str(tmp_path / "cp"), file_pattern="*.parquet",
                   retention_days=30).awaitTermination()
    assert spark.conf.get(Q.STATE_STORE_PROVIDER) == Q.ROCKSDB_PROVIDER
    got = {r.source_id: r.price for r in Q.current_quotes(spark, table).collect()}
    assert got == {"1": 2.0, "2": 5.0}
