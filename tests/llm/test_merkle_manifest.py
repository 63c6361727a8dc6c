"""The manifest against a tree that is built whole, level by level."""

from __future__ import annotations

from hashlib import sha256

import pytest

from cardfolio.llm import merkle_manifest

ROWS = "doc_id bigint, text string, lang string, source string, n_chars bigint, now string, node string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(doc, source, lang, n_chars, text):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, source, lang, n_chars, text)))


def tree(nodes):
    """The root, and for each leaf the siblings before and after it on every level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, places):
            path.append(("".join(nodes[i - i % 3:i]), "".join(nodes[i + 1:i - i % 3 + 3])))
        places = [i // 3 for i in places]
        nodes = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def manifest(rows):
    sources = {}
    for doc, text, lang, source, n_chars, now, _ in rows:
        pair = (leaf_of(doc, source, lang, n_chars, text), leaf_of(doc, source, lang, n_chars, now))
        sources.setdefault((source is not None, (source or "").encode()), []).append((doc is not None, doc or 0, *pair))
    groups = [sorted(sources[key]) for key in sorted(sources)]
    grown = [tree([leaf for *_, leaf, _ in group]) for group in groups]
    root, last = tree([subroot for subroot, _ in grown])
    for group, (subroot, paths), top in zip(groups, grown, last):
        for (real, doc, leaf, found), path in zip(group, paths):
            for before, after in path + top:
                found = digest(before + found + after)
            proof = digest("".join(a + b for a, b in path + top))
            yield (doc if real else None, leaf, subroot, root, proof, found, found == root)


# Made-up rows; every third text has lost its line end since it was put on record.
MANY = [(2**60 + i, f"text\n{i}", "en", source, i, f"text{'' if i % 3 == 0 else chr(10)}{i}", "x")
        for source, n in (("big", 70), ("three", 3), ("é", 9), ("Z", 10)) for i in range(n)]
ODD = [(5, "a", None, None, None, "a", None), (5, "a", None, None, None, "a", None), (None, None, None, "", None, None, ""),
       (2**60 + 1, "b", "", "", 1, None, "")]


@pytest.mark.parametrize("height", [1, 2, 8])
@pytest.mark.parametrize("rows", [MANY + ODD, MANY[:1], ODD[:1], []], ids=["many", "one", "no source", "none"])
def test_manifest_is_that_of_the_whole_tree(spark, rows, height):
    found = merkle_manifest.audit_rows(spark.createDataFrame(rows, ROWS), {"text": "now"}, height=height)
    assert sorted(map(tuple, found.collect()), key=str) == (sorted(manifest(rows), key=str) if rows else [])
