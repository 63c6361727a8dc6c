"""Quality field, token ids, exact copies and personal data against plain Python on random texts, and repeated ids."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cardfolio.llm import exact_dedup, line_quality, packing, personal_data, pieces
from cardfolio.llm.common import text_blocks, tokenizer_file

KINDS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SIGNS = ["İ", "i̇", "̇", "é", "é", "ẞ", "ΐ", "Σ", "a", "B", "'s", "9", "½", ".", ">", "-", " ", "\n", "_", "|",
         "가", "ि", "😀", "‍"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_of_random_texts_equal_the_tokenizer(name):
    told = open(tokenizer_file(name), encoding="utf-8").read()
    tokenizer, draw = Tokenizer.from_str(told), random.Random(1)
    tokenizer.no_truncation()
    texts = ["".join(draw.choice(SIGNS) for _ in range(draw.randint(0, 12))) for _ in range(5000)] + ["İ>", "İ."]
    ids, lengths = pieces.PieceEncoder(told).encode(pa.array(texts))
    found = np.split(ids, np.cumsum(lengths)[:-1])
    assert [f.tolist() for f in found] == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_encoder_keeps_pieces_in_use_when_it_makes_room(monkeypatch):
    monkeypatch.setattr(pieces, "KEPT_PIECES", 5)
    told = open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8").read()
    encoder, tokenizer = pieces.PieceEncoder(told), Tokenizer.from_str(told)
    for text in ["one two three four", "one two five six", "one seven"]:
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert {x.strip() for x in encoder.kept} >= {"one", "seven"}
    encoder.encode(pa.array(["one eight nine ten eleven"]))
    assert {x.strip() for x in encoder.kept} == {"one", "eight", "nine", "ten", "eleven"}


def test_freed_memory_goes_back_after_the_last_block():
    def held() -> int:
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    arrays = [np.ones(8000) for _ in range(3000)]
    full, arrays = held(), arrays[-1:]  # the last one keeps the C library from giving back what lies below it
    assert len(list(text_blocks(iter([pa.RecordBatch.from_pydict({"text": ["a"]})])))) == len(arrays)
    assert held() < full - (100 << 20)


def test_packed_pieces_hold_the_ids_of_the_tokenizer(spark, tmp_path):
    texts = ["İ> a.", "word " * 3000, None, "é-é"]
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, KINDS).write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    tokenizer.no_truncation()
    wanted = {}
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        wanted |= {(i, k): (start, len(ids[start:start + 2048]), zlib.crc32(ids[start:start + 2048].tobytes()))
                   for k, start in enumerate(range(0, len(ids), 2048))}
    found = packing.packed_sequences(spark, str(tmp_path)).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in found} == wanted


def test_line_probabilities_equal_a_sum_over_all_labellings():
    draw = np.random.default_rng(1)
    field = line_quality.LineField(np.zeros(1), draw.normal(size=(2, 2)), np.zeros(1), np.ones(1))
    per_text, good = np.array([1, 6, 3]), draw.normal(size=10)
    found, pairs = field.marginals(good, per_text, count=True)
    wanted, linked, begin = [], np.zeros((2, 2)), 0
    for n in per_text:
        ways = np.array(list(itertools.product([0, 1], repeat=n)))
        weight = np.exp(ways @ good[begin:begin + n] + field.links[ways[:, :-1], ways[:, 1:]].sum(1))
        weight /= weight.sum()
        wanted += list(weight @ ways)
        for i, j in itertools.product([0, 1], repeat=2):
            linked[i, j] += weight @ ((ways[:, :-1] == i) & (ways[:, 1:] == j)).sum(1)
        begin += n
    assert np.allclose(found, wanted) and np.allclose(pairs, linked)


def test_quality_is_the_same_in_blocks_of_any_size(monkeypatch):
    draw = random.Random(2)
    texts = pa.array(["\n".join("".join(draw.choice("aB 9.!") for _ in range(draw.randint(0, 9)))
                                for _ in range(draw.randint(0, 40))) for _ in range(50)] + [None, "\n", "x" * 5000])
    width = 3 * len(line_quality.FEATURES) + 1
    field = line_quality.LineField(np.random.default_rng(3).normal(size=width), np.eye(2), np.zeros(width), np.ones(width))
    whole = field.quality(texts)
    monkeypatch.setattr(line_quality, "LINE_BYTES", 100)
    assert np.allclose(whole, field.quality(texts))
    assert np.allclose(whole, [field.quality(texts.slice(i, 1))[0] for i in range(len(texts))])


def test_blocks_hold_no_more_rows_than_can_be_numbered():
    batch = pa.RecordBatch.from_arrays([pa.array([""] * 150_000)], ["text"])
    assert [b.num_rows for b in text_blocks([batch])] == [65_536, 65_536, 18_928]


def test_exact_copies_equal_a_comparison_of_all_texts(spark, tmp_path):
    draw = random.Random(4)
    texts = ["".join(draw.choice("ab \t\n\x0b ") for _ in range(draw.randint(0, 6))) for _ in range(300)] + [None]
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, KINDS).write.parquet(f"{tmp_path}/documents.parquet")
    bare = [re.sub("[\x20\x09-\x0D]", "", t or "") for t in texts]
    groups = {b: [i for i, other in enumerate(bare) if other == b] for b in bare}
    stays = {b: min(ids, key=lambda i: (-len(texts[i] or ""), i)) for b, ids in groups.items()}
    wanted = {(i, stays[b], len(groups[b]), stays[b] == i, hashlib.sha256(b.encode()).hexdigest()) for i, b in enumerate(bare)}
    assert {tuple(r) for r in exact_dedup.exact_copies(spark, str(tmp_path)).collect()} == wanted


def luhn(digits):
    turned = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in turned) % 10 == 0


def test_plain_personal_data_equals_the_patterns(spark):
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 14 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 10 <= len(d) <= 15)}
    draw = random.Random(5)  # made-up texts, with a public sample card number in some
    texts = ["".join(draw.choice(["1", "25", "0", ".", "-", " ", "+1", "@", "a.b", "(", "4111 1111 1111 1111", "x", "😀"])
                     for _ in range(draw.randint(0, 25))) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in personal_data.add_spans(docs).collect():
        wanted = sorted((m.start(), rank, kind, m.end()) for rank, (kind, (pattern, holds)) in enumerate(patterns.items())
                        for m in re.finditer(pattern, texts[row.doc_id]) if holds(m.group(), re.sub("[^0-9]", "", m.group())))
        assert [(s.start, s.rank, s.kind, s.stop) for s in row.spans if s.kind in patterns] == wanted


def test_a_document_that_shares_its_id_with_a_near_copy_stays(spark):
    # Made-up words. One row of id 2 is a near copy of document 1, the other has a text of its own.
    words = [f"word{i}" for i in range(80)]
    texts = [(1, " ".join(words)), (2, " ".join([*words[:-1], "end"])), (2, " ".join(f"other{i}" for i in range(80))),
             (3, " ".join(f"third{i}" for i in range(80))), (None, " ".join(words)), (None, None)]
    docs = spark.createDataFrame([(*t, None, None, None) for t in texts], KINDS)
    left = corpus_pipeline.keep_one_of_similar(spark, corpus_pipeline.keep_one_copy(spark, docs, ""), "")
    found = [(r.doc_id, (r.text or "").split(" ")[0]) for r in left.collect()]
    assert len(found) == 4 and {word for _, word in found} == {"word0", "other0", "third0", ""}
