"""Daily price runs, product owners and links between versions, with answers written by hand."""

from __future__ import annotations

import os

import pytest

from cardfolio.plans import price_runs, relations
from cardfolio.sources.tables import SCHEMAS

PRICE = SCHEMAS["price_archive"]


def price(day, amount, uuid="u"):
    return (uuid, day, "paper", "northmarket", "retail", "normal", amount, "USD")


def test_runs_store_their_day_and_remove_expired_ones(spark):
    archive = [price("2026-01-01", 1.0), price("2026-01-02", 2.0), price("2026-01-02", None), price("2026-03-01", 3.0),
               price("2026-04-02", 9.0)]
    today = [price("2026-04-01", 4.0), price("2026-04-02", 5.0), price("2026-04-02", 6.0, "v")]
    store = price_runs.DayStore(spark, spark.createDataFrame(archive, PRICE))
    untouched = {name: os.stat(f"{store.path}/price_date=2026-03-01/{name}").st_mtime_ns
                 for name in os.listdir(f"{store.path}/price_date=2026-03-01")}
    days = ["2026-04-03", "2026-04-01", "2026-04-02"]
    told = price_runs.run_days(store, spark.createDataFrame(today, PRICE), days)
    assert [tuple(r) for r in told.collect()] == [
        ("2026-04-01", 1, 5, []), ("2026-04-02", 2, 4, ["2026-01-01"]), ("2026-04-03", 0, 3, ["2026-01-02"])]
    left = sorted((r.price_date, r.uuid, r.price) for r in store.read().collect())
    assert left == [("2026-03-01", "u", 3.0), ("2026-04-01", "u", 4.0), ("2026-04-02", "u", 5.0), ("2026-04-02", "v", 6.0)]
    assert untouched == {name: os.stat(f"{store.path}/price_date=2026-03-01/{name}").st_mtime_ns for name in untouched}
    # A day that runs again leaves the same history.
    again = price_runs.run_days(store, spark.createDataFrame(today, PRICE), ["2026-04-02"])
    assert [tuple(r) for r in again.collect()] == [("2026-04-02", 2, 3, [])]
    assert left == sorted((r.price_date, r.uuid, r.price) for r in store.read().collect())


def test_runs_never_open_the_whole_history(spark, monkeypatch):
    store = price_runs.DayStore(spark, spark.createDataFrame([price("2026-03-01", 3.0)], PRICE))
    monkeypatch.delattr(price_runs.DayStore, "read")
    told = price_runs.run_days(store, spark.createDataFrame([price("2026-04-01", 4.0)], PRICE), ["2026-04-01"])
    assert [tuple(r) for r in told.collect()] == [("2026-04-01", 1, 2, [])]


def test_versions_of_one_illustration_name_each_other(spark, tmp_path):
    columns = ["id", "lang", "set_code", "collector_number", "illustration_id", "finishes", "updated_at"]
    rows = [("a", "en", "x", "1", "art", ["foil"], 1), ("b", "en", "X", "2", "art", ["nonfoil", "foil"], 1),
            ("c", "en", "X", "10", "art", None, 1), ("d", "en", "X", "11", "art", ["nonfoil"], 1),
            ("e", "en", "X", "12", None, ["nonfoil"], 1), ("f", "en", "Y", "1", "art", ["nonfoil"], 1),
            ("g", "de", "X", "2", "art", ["nonfoil"], 1)]
    schema = spark.createDataFrame([], SCHEMAS["card_feed"]).schema
    made = [tuple(dict(zip(columns[:-1], row)).get(name) for name in schema.names) for row in rows]
    spark.createDataFrame(made, schema).write.parquet(f"{tmp_path}/card_feed.parquet")
    spark.createDataFrame([(i, None, i.upper()) for i in "abcdefg"], SCHEMAS["legacy_uuids"]).write.parquet(
        f"{tmp_path}/legacy_uuids.parquet")
    found = {r.id: (r.uuid, r.foil_version_id, r.nonfoil_version_id)
             for r in relations.foil_nonfoil_links(spark, str(tmp_path)).collect()}
    assert found == {"a": ("A", "C", "D"), "b": ("B", "A", None), "c": ("C", None, "A"), "d": ("D", "A", None),
                     "e": ("E", None, None), "f": ("F", None, None), "g": ("G", "A", None)}
    assert [r.id for r in relations.foil_nonfoil_links(spark, str(tmp_path), ["y"]).collect()] == ["f"]
