"""Item rules on small rows, with answers written by hand."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardfolio import rules
from cardfolio.operators import items as I
from cardfolio.plans import prices, relations
from cardfolio.streaming import quotes


def test_type_line_parts(spark):
    wanted = {
        "Legendary Creature — Time Lord Doctor": (["Legendary"], ["Creature"], ["Time Lord", "Doctor"]),
        "Basic Snow Land — Island": (["Basic", "Snow"], ["Land"], ["Island"]),
        "Plane — Bolas's Meditation Realm": ([], ["Plane"], ["Bolas's Meditation Realm"]),
        "Artifact — A — B": ([], ["Artifact"], ["A", "—", "B"]),
        "Instant": ([], ["Instant"], []),
        None: ([], ["Card"], []),
    }
    lines = spark.createDataFrame([(line,) for line in wanted], "line string")
    for row in lines.select("line", *I.split_type_line(F.col("line"))).collect():
        assert tuple(row)[1:] == wanted[row.line]


def test_leader_conditions(spark):
    parts = spark.createDataFrame([
        (1, "a", "Legendary Creature — Elf", None, None, "rare", True),
        (2, None, "Planeswalker", "x", None, "rare", None),
        (3, "b", "Legendary Creature", "", None, "uncommon", True),
        (4, None, "Artifact — Vehicle", None, "3", "uncommon", None),
        (5, None, None, "This can be your commander.", None, None, None),
    ], "id int, side string, type_line string, oracle_text string, power string, rarity string, is_active boolean")
    judged = relations.eligibility(parts.withColumn("statuses", F.create_map(F.lit("predh"), F.lit("legal"))),
                                   rules.LEADER_CONDITIONS, "leads")
    found = {r.id: r.leads and {k for k, v in r.leads.asDict().items() if v} for r in judged.collect()}
    assert found == {1: {"commander", "predh", "brawl"}, 2: {"oathbreaker"}, 3: None, 4: {"pauper_commander"},
                     5: {"commander", "predh"}}


def test_composites_take_their_result_from_related_parts(spark):
    part = "array<struct<component: string, name: string>>"
    items = spark.createDataFrame([("A", [("meld_result", "R")]), ("B", [("meld_result", "R"), ("token", "T")]),
                                   ("R", [("meld_result", "R")]), ("C", None)], f"name string, all_parts {part}")
    triplets = relations.composite_triplets(items)
    assert [tuple(r) for r in triplets.collect()] == [("A", "B", "R")]
    labeled = relations.label_composites(items.withColumn("side", F.lit(None).cast("string")), triplets)
    assert {(r.name, r.face_name, r.side) for r in labeled.collect()} == {
        ("A // R", "A", "a"), ("B // R", "B", "a"), ("R", "R", "b"), ("C", None, None)}


def test_price_stream_reads_a_folder_of_part_files(spark, small, tmp_path):
    feed = spark.read.parquet(f"{small}/price_feed.parquet")
    feed.repartition(3).write.parquet(f"{tmp_path}/price_feed.parquet")
    streamed = quotes.price_feed_streaming(spark, str(tmp_path))
    assert streamed.exceptAll(prices.parse_vendor_quotes(spark, small).select(streamed.columns)).count() == 0
    assert streamed.count() == quotes.price_feed_streaming(spark, small).count() > 0
