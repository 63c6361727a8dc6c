"""Operators on small rows built here, each checked against a brute-force Python answer or a round trip."""

from __future__ import annotations

import datetime as dt
import json
import math
import uuid

from pyspark.sql import Window
from pyspark.sql import functions as F

from cardfolio.functions import expressions as X
from cardfolio.operators import ordering as O
from cardfolio.plans import items as P
from cardfolio.plans import prices as PR
from cardfolio.operators import quality as Q
from cardfolio.sources.tables import SCHEMAS


def test_uuid5_matches_python(spark):
    names = ["abc", "Æther Vial", "ß", "", "x" * 500, "日本語a"]
    df = spark.createDataFrame([(n,) for n in names] + [(None,)], "n string")
    got = {r.n: r.u for r in df.select("n", X.uuid5("n").alias("u")).collect()}
    for n in names:
        assert got[n] == str(uuid.uuid5(uuid.NAMESPACE_DNS, n))
    assert got[None] is None


def test_diff_datasets(spark):
    schema = "id string, name string, tags array<string>"
    exp = spark.createDataFrame([("1", "a", ["x", None]), ("2", "b", None), ("3", "c", ["y"])], schema)
    act = spark.createDataFrame([("1", "a", ["x", None]), ("3", "C", ["y", "z"]), ("4", "d", [])], schema)
    got = sorted(tuple(r) for r in Q.diff_datasets(exp, act, "id", ["name", "tags"]).collect())
    assert got == [("2", "*", "missing"), ("3", "name", "value"), ("3", "tags", "value"), ("4", "*", "extra")]


def test_compare_manifests_thresholds(spark):
    schema = "key string, size bigint, count bigint"
    prev = spark.createDataFrame([("gone", 100, 10), ("ok", 1000, 1000), ("sizewarn", 1000, 1000),
                                  ("sizefail", 1000, 1000), ("countwarn", 1000, 1000), ("countfail", 1000, 1000),
                                  ("grow", 10, 10), ("zero", 0, 0)], schema)
    cur = spark.createDataFrame([("ok", 990, 1000), ("sizewarn", 980, 1000), ("sizefail", 900, 1000),
                                 ("countwarn", 1000, 990), ("countfail", 1000, 950), ("grow", 50, 50),
                                 ("zero", 5, 5), ("new", 1, 1)], schema)
    got = dict(tuple(r) for r in Q.compare_manifests(prev, cur).collect())
    assert got == {"gone": "fail", "ok": "ok", "sizewarn": "warn", "sizefail": "fail", "countwarn": "warn",
                   "countfail": "fail", "grow": "ok", "zero": "ok", "new": "new"}


HISTORY = "uuid string, price_date string, source string, provider string, price_type string, finish string, " \
          "price double, currency string"


def test_upsert_new_wins_and_is_idempotent(spark):
    archive = spark.createDataFrame([
        ("u1", "2026-12-01", "paper", "p", "retail", "normal", 1.0, "USD"),
        ("u1", "2026-12-01", "paper", "p", "retail", "normal", 2.0, "USD"),   # repeated key: greatest price
        ("u2", "2026-12-01", "paper", "p", "retail", "foil", None, "USD"),
        ("u3", "2026-12-01", "paper", "p", "buylist", "foil", 5.0, "USD")], HISTORY)
    new = spark.createDataFrame([
        ("u3", "2026-12-01", "paper", "p", "buylist", "foil", 4.0, "EUR"),
        ("u4", "2026-12-02", "paper", "p", "retail", "normal", 7.0, "USD")], HISTORY)
    once = PR.upsert(archive, new)
    twice = PR.upsert(once, new)
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == sorted(tuple(r) for r in twice.collect())
    assert rows == [("u1", "2026-12-01", "paper", "p", "retail", "normal", 2.0, "USD"),
                    ("u3", "2026-12-01", "paper", "p", "buylist", "foil", 4.0, "EUR"),
                    ("u4", "2026-12-02", "paper", "p", "retail", "normal", 7.0, "USD")]


def test_nest_and_flatten_round_trip(spark):
    rows = [("u1", "2026-12-01", "paper", "p", "retail", "normal", 1.5, "USD"),
            ("u1", "2026-12-02", "paper", "p", "retail", "normal", 1.25, "USD"),
            ("u1", "2026-12-01", "paper", "p", "buylist", "foil", 0.5, "USD"),
            ("u1", "2026-12-01", "mtgo", "q", "retail", "normal", 0.02, "EUR"),
            ("u2", "2026-12-01", "paper", "p", "retail", "etched", 9.0, "USD")]
    df = spark.createDataFrame(rows, HISTORY)
    docs = PR.nest_prices(df)
    doc = json.loads(docs.filter("uuid = 'u2'").first().prices_json)
    assert doc == {"paper": {"p": {"buylist": {}, "currency": "USD", "retail": {"etched": {"2026-12-01": 9.0}}}}}
    back = sorted(tuple(r) for r in PR.flatten_prices(docs).collect())
    assert back == sorted(rows)


def test_rank_within_groups_matches_row_number(spark):
    rows = [("hot" if i % 3 else f"g{i % 7}", i * 7919 % 1000, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, v int, i int")
    got = {r.i: r.rank for r in O.rank_within_groups(df, ["g"], ["v", "i"], "rank", num_partitions=16).collect()}
    want = {r.i: r.rn for r in df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy("v", "i"))).collect()}
    assert got == want


def test_symbol_score(spark):
    costs = ["{2}{W}", "{X}{X}{R}", "{HW}", "{2/W}", "{W/P}", "{W/U}", None, "", "{10}"]
    df = spark.createDataFrame([(c,) for c in costs], "c string")
    got = [r.s for r in df.select(X.symbol_score("c").alias("s")).collect()]
    assert got == [3.0, 1.0, 0.5, 2.0, 1.0, 1.0, 0.0, 0.0, 10.0]


def test_window_and_expired_dates(spark):
    rows = [("u", d, "paper", "p", "retail", "normal", 1.0, "USD") for d in ("2026-09-30", "2026-10-02", "2026-12-31")]
    df = spark.createDataFrame(rows, HISTORY)
    assert [r.price_date for r in PR.window_rows(df, "2026-12-31").collect()] == ["2026-10-02", "2026-12-31"]
    assert [r.price_date for r in PR.expired_dates(df, "2026-12-31").collect()] == ["2026-09-30"]


SEALED_CONTENTS = SCHEMAS["sealed_contents"]


def test_running_sum_within_groups_matches_window(spark):
    rows = [("hot" if i % 4 else f"g{i % 5}", (i * 37) % 500, i, i % 3) for i in range(1500)]
    df = spark.createDataFrame(rows, "g string, v int, i int, x bigint")
    got = {r.i: r.s for r in O.running_sum_within_groups(df, ["g"], ["v", "i"], "x", "s", num_partitions=12).collect()}
    w = Window.partitionBy("g").orderBy("v", "i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = {r.i: r.s for r in df.withColumn("s", F.sum("x").over(w)).collect()}
    assert got == want


def test_link_nearby_strict_and_fallback(spark):
    from cardfolio.plans import relations as REL

    rows = [("S", "en", "Part A", "10", "pa", "Whole"), ("S", "en", "Part B", "12", "pb", "Whole"),
            ("S", "en", "Whole", "11", "w1", None), ("S", "en", "Whole", "40", "w2", None),
            ("S", "en", "Lone", "5", "lo", "Far"), ("S", "en", "Far", "90", "f1", None),
            ("S", "de", "Part A", "10", "pa-de", "Whole")]
    df = spark.createDataFrame(rows, "set_code string, lang string, name string, collector_number string, "
                                     "uuid string, target string")
    got = {r.uuid: r.links for r in REL.link_nearby(df, "target").collect()}
    # strict match has one entry while names alone give two: the loose links win
    assert got == {"pa": ["w1", "w2"], "pb": ["w1", "w2"], "lo": ["f1"]}


def test_inherit_from_related(spark):
    from cardfolio.plans import relations as REL

    tokens = spark.createDataFrame([("t1", ["Beast", "Zebra"], None), ("t2", [], None), ("t3", ["Beast"], 7.0)],
                                   "name string, rel array<string>, mv double")
    donors = spark.createDataFrame([("Beast", 3.0), ("Beast", 2.0), ("Zebra", 9.0)], "name string, mv double")
    got = {r.name: r.mv for r in REL.inherit_from_related(tokens, "rel", "mv", donors=donors).collect()}
    assert got == {"t1": 2.0, "t2": None, "t3": 7.0}


def test_merging_prices_leaves_other_days_alone(spark, tmp_path):
    def rows(*prices):
        return spark.createDataFrame([("u", day, "paper", "p", "retail", "normal", price, "USD") for day, price in prices],
                                     SCHEMAS["price_archive"])

    def files():
        return {day: sorted(str(f) for f in (tmp_path / f"h/price_date={day}").glob("*.parquet")) for day in ("2026-01-01", "2026-01-02")}

    path = str(tmp_path / "h")
    PR.write_history(rows(("2026-01-01", 1.0), ("2026-01-02", 2.0)), path)
    before = files()
    for _ in range(2):  # a rerun changes nothing
        PR.merge_days(spark, path, rows(("2026-01-02", 5.0), ("2026-01-03", 3.0)))
        stored = PR.read_history(spark, path)
        assert sorted((r.price_date, r.price) for r in stored.collect()) == [
            ("2026-01-01", 1.0), ("2026-01-02", 5.0), ("2026-01-03", 3.0)]
    assert files()["2026-01-01"] == before["2026-01-01"] and files()["2026-01-02"] != before["2026-01-02"]


def test_cut_lineage_writes_under_the_shared_checkpoint_folder(spark):
    from cardfolio.session import cut_lineage

    root = spark.conf.get("spark.checkpoint.dir")
    df = spark.createDataFrame([(1, ["a"], None), (2, [], {"k": 1})], "i int, a array<string>, m map<string,int>")
    cut = cut_lineage(df)
    assert sorted(map(tuple, cut.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert all(f.replace("file://", "").replace("file:", "").startswith(root) for f in cut.inputFiles())
    empty = cut_lineage(df.filter("i > 5"))
    assert empty.count() == 0 and empty.schema == df.schema


def test_one_copy_stays_and_no_second_copy_of_the_texts(spark, small):
    import glob

    import corpus_pipeline

    docs = spark.createDataFrame([(1, "a b"), (2, "ab"), (3, "c")], "doc_id long, text string")
    folders = f"{spark.conf.get('spark.checkpoint.dir')}/landed-texts-*"
    before = glob.glob(folders)
    assert {r.doc_id for r in corpus_pipeline.keep_one_copy(spark, docs, small).collect()} == {1, 3}
    assert glob.glob(folders) == before


def test_a_stored_stage_leaves_no_shuffle_files(spark):
    import time

    from cardfolio.session import cut_lineage

    def shuffles():
        blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
        return {blocks.apply(i).name().split("_")[1] for i in range(blocks.size()) if blocks.apply(i).name().startswith("shuffle_")}

    before = shuffles()
    cut = cut_lineage(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    until = time.time() + 10                                               # files are removed in the background
    while shuffles() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffles() - before and cut.count() == 7


def test_scale_conf():
    from cardfolio.session import scale_conf

    small = scale_conf(10 << 20)
    big = scale_conf(100 * 10**12)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert big["spark.sql.shuffle.partitions"] == "372530"
    assert scale_conf(1 << 40)["spark.sql.shuffle.partitions"] == "4096"


def test_repair_repeated_name(spark):
    df = spark.createDataFrame([("Ant // Bee // Ant",), ("Ant // Bee",), ("Ant // Bee // Cat",), (None,)], "n string")
    got = [r.r for r in df.select(X.repair_repeated_name("n").alias("r")).collect()]
    assert got == ["Ant // Bee // Ant // Bee", "Ant // Bee", "Ant // Bee // Cat", None]
