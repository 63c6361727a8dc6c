"""JSON readers on small files and payloads built here (all values made up for the tests)."""

from __future__ import annotations

import gzip
import json

import pytest

from cardfolio.functions import expressions as X
from cardfolio.sources import json_feeds as J

SCHEMA = "id string, name string, cmc double, mtgo_id string"


def test_read_feed_ndjson_gzip_blank_lines_and_string_ids(spark, tmp_path):
    lines = [json.dumps({"id": "a", "name": "Alpha", "cmc": 2, "mtgo_id": 17}), "",
             json.dumps({"id": "b", "name": "Ærø", "cmc": 1.5, "mtgo_id": "x9"}), "   "]
    (tmp_path / "one.json").write_text("\n".join(lines) + "\n")
    with gzip.open(tmp_path / "two.json.gz", "wt") as f:
        f.write(json.dumps({"id": "c", "name": None, "cmc": None}) + "\n")
    got = sorted(tuple(r) for r in J.read_feed(spark, str(tmp_path), SCHEMA, string_columns=("mtgo_id",)).collect())
    assert got == [("a", "Alpha", 2.0, "17"), ("b", "Ærø", 1.5, "x9"), ("c", None, None, None)]


def test_read_feed_array_file(spark, tmp_path):
    (tmp_path / "all.json").write_text(json.dumps([{"id": "a", "name": "A", "cmc": 1}, {"id": "b", "name": "B"}], indent=2))
    got = sorted(tuple(r) for r in J.read_feed(spark, str(tmp_path / "all.json"), SCHEMA, array_file=True).collect())
    assert got == [("a", "A", 1.0, None), ("b", "B", None, None)]


def test_read_feed_bad_records(spark, tmp_path):
    (tmp_path / "f.json").write_text('{"id": "a", "name": "A"}\n{"id": "b", "name": \n')
    tolerant = J.read_feed(spark, str(tmp_path), SCHEMA, tolerate_bad_records=True)
    rows = sorted(tolerant.collect(), key=lambda r: str(r.id))
    assert [(r.id, r[J.CORRUPT_COLUMN] is not None) for r in rows] == [(None, True), ("a", False)]
    with pytest.raises(Exception):
        J.read_feed(spark, str(tmp_path), SCHEMA).collect()


def test_unpack_responses_and_money(spark):
    payloads = [("2026-12-01", json.dumps({"result": {"prices": [{"sku": 1, "price": "$1,234.50"},
                                                                 {"sku": 2, "price": " 3.10 "}, {"sku": 3, "price": "N/A"}]}})),
                ("2026-12-02", "not json"), ("2026-12-03", json.dumps({"result": {}}))]
    df = spark.createDataFrame(payloads, "day string, body string")
    out = J.unpack_responses(df, "body", "result.prices", "result struct<prices: array<struct<sku: bigint, price: string>>>",
                             keep=("day",))
    got = sorted((r.day, r.sku, r.p) for r in out.select("day", "sku", X.parse_money("price").alias("p")).collect())
    assert got == [("2026-12-01", 1, 1234.5), ("2026-12-01", 2, 3.1), ("2026-12-01", 3, None)]


def test_keyed_json_rows(spark):
    df = spark.createDataFrame([("r1", json.dumps({"id1": {"a": "u1", "b": "u2"}, "id2": {"a": "u3"}})), ("r2", None)],
                               "k string, j string")
    got = sorted(tuple(r) for r in J.keyed_json_rows(df, "j", ["id", "side"], keep=("k",)).collect())
    assert got == [("r1", "id1", "a", "u1"), ("r1", "id1", "b", "u2"), ("r1", "id2", "a", "u3")]
    lists = spark.createDataFrame([(json.dumps({"S": {"1": ["x", "y"], "2": ["z"]}}),)], "j string")
    got = sorted(tuple(r) for r in J.keyed_json_rows(lists, "j", ["set", "number"], first_of_list=True).collect())
    assert got == [("S", "1", "x"), ("S", "2", "z")]
