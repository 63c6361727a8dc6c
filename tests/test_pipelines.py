"""The three daily pipelines on the smallest tables: invariants of what they write and read back."""

from __future__ import annotations

import json
import re

from pyspark.sql import functions as F
from cardfolio.plans import prices as PR
from cardfolio.sources.tables import Tables


def test_price_build_window_and_documents(spark, small, tmp_path):
    root = str(tmp_path / "prices")
    merged = PR.upsert(Tables(spark, small).price_archive, PR.todays_prices(spark, small, root))
    PR.write_history(merged, f"{root}/history")
    hist = PR.read_history(spark, f"{root}/history")
    assert hist.count() == merged.count()
    window = PR.window_rows(hist, "2026-12-31")
    assert window.agg(F.min("price_date")).first()[0] >= "2026-10-02"
    docs = PR.nest_prices(window)
    assert docs.count() == window.select("uuid").distinct().count()
    doc = json.loads(docs.first().prices_json)
    for providers in doc.values():
        for entry in providers.values():
            assert set(entry) == {"buylist", "currency", "retail"}
    # A provider's document carries one currency (the smallest when rows differ), so compare the rest exactly
    # and the currency against that rule.
    flat = PR.flatten_prices(docs)
    cols = ["uuid", "price_date", "source", "provider", "price_type", "finish", "price"]
    assert sorted(map(tuple, flat.select(*cols).collect())) == sorted(map(tuple, window.select(*cols).collect()))
    smallest = window.groupBy("uuid", "source", "provider").agg(F.min("currency").alias("c"))
    assert flat.join(smallest, ["uuid", "source", "provider"]).filter(F.col("currency") != F.col("c")).count() == 0


def test_merged_prices_lie_by_day(spark):
    texts = ", ".join(f"'x' as {column}" for column in ("source", "provider", "price_type", "finish", "currency"))
    rows = spark.sql("select string(id % 200) as uuid, string(date_add(date'2026-12-01', int(id div 200))) as price_date, "
                     f"{texts}, 1.0D as price from range(4000)")            # 20 days
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        merged = PR.upsert(rows.filter("price_date < '2026-12-15'"), rows.filter("price_date > '2026-12-10'"))
        places = merged.groupBy("price_date", F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(place["count"] for place in places) == 4000
    tasks = len({place.task for place in places})
    assert tasks > 1 and len(places) < 20 + tasks                           # tasks share a day only with their neighbours


def test_part_translations_agree_with_item_translations(spark, data_dir):
    import os

    from cardfolio.operators import items as I
    from cardfolio.plans import items as P
    from cardfolio.plans import relations as REL

    base = os.path.join(data_dir, "sf0.01")
    labelled = P.language_labeled(spark, base)
    parts = I.explode_parts(labelled)
    per_part = REL.foreign_part_rows(labelled, parts)
    first = per_part.filter("face_id = 0").select("id", "language", "name", "foreign_uuid")
    item = REL.foreign_rows(labelled)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, item.collect()))
    later = per_part.filter("face_id > 0").collect()
    assert all(r.foreign_uuid not in {x.foreign_uuid for x in item.collect()} for r in later[:50])
