"""Nested differences, the row model and what the choices of a product hold, against plain Python and answers by hand."""

from __future__ import annotations

import json

import pytest

from cardfolio.operators import differences, row_model
from cardfolio.plans import checks


def plain_changes(old, new, path=""):
    if old == new:
        return []
    if isinstance(old, dict) and isinstance(new, dict):
        return [c for k in old for c in plain_changes(old[k], new[k], f"{path}.{k}" if path else k)]
    if isinstance(old, list) and isinstance(new, list):
        length = [(path, "length", len(old), len(new))] if len(old) != len(new) else []
        return length + [c for i, (a, b) in enumerate(zip(old, new)) for c in plain_changes(a, b, f"{path}[{i}]")]
    return [(path, "value", old, new)]


def test_changes_of_sent_again_items_equal_a_plain_comparison(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    feed = spark.read.parquet(f"{folder}/card_feed.parquet")
    versions = {}
    for row in feed.collect():
        row = row.asDict(recursive=True)
        versions.setdefault(row.pop("id"), {})[row.pop("updated_at")] = row
    wanted = {(key, time, path, kind): (old, new) for key, rows in versions.items()
              for before, time in zip(sorted(rows), sorted(rows)[1:])
              for path, kind, old, new in plain_changes(rows[before], rows[time])}
    found = {tuple(r)[:4]: tuple(v and json.loads(v) for v in tuple(r)[4:]) for r in checks.item_change_log(spark, folder).collect()}
    assert found == wanted and found


def test_changes_inside_lists_nulls_and_copies(spark):
    part = "array<struct<n: string, c: array<string>>>"
    rows = [("a", 1, [("x", ["r"])], None), ("a", 1, [("x", ["r"])], None), ("a", 2, [("y", ["r", "g"]), (None, None)], 1.5),
            ("a", 3, None, 1.5), ("b", 1, None, None)]
    df = spark.createDataFrame(rows, f"id string, t int, parts {part}, `v.w` double")
    found = {tuple(r) for r in differences.version_changes(df, "id", "t").collect()}
    assert found == {
        ("a", 2, "parts", "length", "1", "2"), ("a", 2, "parts[0].n", "value", '"x"', '"y"'),
        ("a", 2, "parts[0].c", "length", "1", "2"), ("a", 2, "v.w", "value", None, "1.5"),
        ("a", 3, "parts", "value", '[{"n":"y","c":["r","g"]},{"n":null,"c":null}]', None)}
    assert differences.version_changes(df.limit(0), "id", "t").count() == 0


def test_each_difference_of_two_documents_is_listed_once(spark):
    old = {"a": {"n": 1, "gone": {"deep": 1}, "list": [1, {"w": 2}, 3]}, "same": [1, 2], "flag": True, "t": "07"}
    new = {"t": 7, "flag": 1, "same": [1, 2], "a": {"list": [1, {"w": 3}], "n": "1", "new": None}}
    expected = spark.createDataFrame([(1, json.dumps(old)), (2, "{}"), (3, '{"x": 1, "y": 2}'), (4, None)], "k int, d string")
    actual = spark.createDataFrame([(1, json.dumps(new)), (3, '{"y": 2, "x": 1}'), (4, None), (5, "[]")], "k int, d string")
    found = sorted(tuple(r) for r in differences.diff_documents(expected, actual, "k", "d").collect())
    assert found == [(1, "a.gone", "missing"), (1, "a.list", "length"), (1, "a.list[1].w", "value"), (1, "a.n", "type"),
                     (1, "a.new", "extra"), (1, "flag", "value"), (1, "t", "value"), (2, "", "missing"), (5, "", "extra")]


def test_rejected_rows_keep_all_their_reasons(spark, tmp_path):
    model = [row_model.Rule("name", "required"), row_model.Rule("faces.cost", "required"), row_model.Rule("tags", "allowed", ("x", "y"))]
    rows = [(1, "A", [("1",), (None,), (None,)], ["x", "z", "z"]), (2, None, None, None), (3, "B", [], ["x", None]), (4, "C", [None], ["y"])]
    df = spark.createDataFrame(rows, "reasons int, name string, faces array<struct<cost: string>>, tags array<string>")
    report = row_model.quarantine(df, model, f"{tmp_path}/rejected")
    assert {tuple(r) for r in report.collect()} == {
        ("name", "required", 1), ("faces.cost", "required", 2), ("tags", "allowed", 1), ("*", "rejected", 3)}
    stored = {r.row.reasons: [x.path for x in r.reasons] for r in spark.read.parquet(f"{tmp_path}/rejected").collect()}
    assert stored == {1: ["faces.cost", "tags"], 2: ["name"], 4: ["faces.cost"]}
    assert [tuple(r) for r in row_model.quarantine(df.limit(0), model, f"{tmp_path}/none").collect()] == [("*", "rejected", 0)]
