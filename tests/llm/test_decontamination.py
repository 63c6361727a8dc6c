"""Benchmark passages in documents against a search for every run of words."""

from __future__ import annotations

import random
import re

import pytest

from cardfolio.llm import decontamination

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id bigint, text string, items string, `row` int"
ITEMS = "item_id bigint, text string"


def words(text):
    return WORDS.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))


def passages(docs, items, span):
    """For each document: words, words in a run that an item has too, and the items that have such runs."""
    runs = {}
    for item, text in items:
        told = words(text)
        size = min(span, len(told))
        for k in range(len(told) - size + 1 if told and item is not None else 0):
            runs.setdefault(tuple(told[k:k + size]), set()).add(str(item))
    for doc, text, *_ in docs:
        told, hit, found = words(text), set(), set()
        for size in {len(run) for run in runs}:
            for k in range(len(told) - size + 1):
                if tuple(told[k:k + size]) in runs:
                    hit.update(range(k, k + size))
                    found |= runs[tuple(told[k:k + size])]
        yield doc, len(told), len(hit), sorted(found)


def found_in(spark, docs, items, span):
    got = decontamination.benchmark_passages(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), span)
    return sorted((tuple(r) for r in got.collect()), key=str)


@pytest.mark.parametrize("span", [1, 2, 5, 10])
def test_every_shared_run_is_found(spark, span):
    # Few different words, so that runs repeat and overlap in every way.
    draw = random.Random(span)

    def text(longest):
        return "".join(draw.choice(["a", "B", "é", "Σ9", "c"]) + draw.choice([" ", ", ", "\n", "_"])
                       for _ in range(draw.randint(0, longest)))

    items = [(i, text(14)) for i in range(12)] + [(3, "a b c"), (3, "a b c"), (None, "a"), (90, None), (91, " ... ")]
    docs = [(i, text(60), "x", 1) for i in range(60)] + [(1, "a b c", None, None), (1, "a b c", None, None), (None, "a b", "", 2),
                                                      (92, None, None, 0), (93, "", None, 0), (94, "a " * 5000, None, 0)]
    assert found_in(spark, docs, items, span) == sorted(passages(docs, items, span), key=str)


def test_items_of_few_words_and_empty_tables(spark):
    docs = [(1, "One two THREE four.", None, None), (2, "three", None, None)]
    assert found_in(spark, docs, [(7, "two three"), (8, "three")], 10) == [(1, 4, 2, ["7", "8"]), (2, 1, 1, ["8"])]
    assert found_in(spark, docs, [], 10) == [(1, 4, 0, []), (2, 1, 0, [])]
    assert found_in(spark, [], [(7, "two")], 10) == []
