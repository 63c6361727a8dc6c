"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from cardfolio.llm import spelling_variants


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def forms(words, shortest, least, times):
    n = {w: k for w, k in Counter(w for w in words if w is not None).items() if len(w) >= shortest and k >= least}
    near = {w: sorted((x for x in n if one_letter_apart(w, x)), key=lambda x: (-n[x], x)) for w in n}
    form = {w: near[w][0] if near[w] and n[near[w][0]] >= times * n[w] else None for w in n}
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        yield word, form[word], root, n[word], len(near[word]), n.get(form[word])


def test_two_words_compare_as_letter_by_letter():
    draw = random.Random(3)
    words = ["".join(draw.choice("abé😀") for _ in range(draw.choice([0, 1, 2, 3, 6, 7, 31, 32, 33]))) for _ in range(150)]
    words += [w[:5] + w[6:] for w in words if len(w) > 30]
    assert all(spelling_variants.one_edit(a, b) == one_letter_apart(a, b) for a in words for b in words)


@pytest.mark.parametrize("part_words", [1 << 16, 20, 3])
def test_forms_are_those_of_all_words_compared(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling_variants, "PART_WORDS", part_words)  # parts of any size give the same
    draw = random.Random(part_words)
    made = ["".join(draw.choice("aenß"[:draw.randint(2, 4)]) for _ in range(draw.randint(2, 6))) for _ in range(70)]
    words = [w for w in made for _ in range(draw.choice([1, 2, 5, 30]))] + [None, "", "x" * 40, "x" * 41, "x" * 41, "x" * 90]
    found = spelling_variants.spelling_forms(spark.createDataFrame([(w, 1) for w in words], "word string, n int"), 2, 1, 2)
    assert sorted(map(tuple, found.collect())) == sorted(forms(words, 2, 1, 2))


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "ÄbC--d'É\nx9y"), (1, "ÄbC"), (2, None), (3, ""), (None, "Z 1")], "doc_id int, text string")
    found = sorted(map(tuple, spelling_variants.document_words(docs).collect()), key=str)
    assert found == sorted([(1, "Äbc"), (1, "d"), (1, "É"), (1, "x"), (1, "y"), (1, "Äbc"), (None, "z")], key=str)
    assert spelling_variants.spelling_forms(spelling_variants.document_words(docs)).collect() == []
