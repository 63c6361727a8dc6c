"""Document operators against plain Python on small rows, and exact round trips."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cardfolio.llm import (exact_dedup, fingerprints, license_scan, line_quality, packed_ids, packing, personal_data,
                           sentence_pieces, shingle_join, token_counts)
from cardfolio.llm.common import tokenizer_file

# All texts are made up for these tests; the card, phone and account numbers are public sample numbers.
ODD = [None, "", " ", "a", "a", "A  b\n\n c ", "é 😀 ΑΣ Σ. x<|endoftext|>y <|ENDOFTEXT|>",
       "it's, we'll...\n \n x \t y",
       "word, Word. word!\nword", "ab" * 3000, "The mit of the license under the MIT license.",
       "mail a@b.co or +1 555 010 9999, card 4111 1111 1111 1111 at 10.0.0.1", "\x01 b"]
KINDS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    """A documents table of odd rows, with labels for some of them."""
    folder = str(tmp_path_factory.mktemp("odd-documents"))
    rows = [(7 * i, text, None, None, None) for i, text in enumerate(ODD)]
    spark.createDataFrame(rows, KINDS).write.parquet(f"{folder}/documents.parquet")
    labels = [(7 * i, i % 2, 0) for i in range(0, len(ODD), 2)] + [(None, 1, None), (7, None, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("no-documents"))
    spark.createDataFrame([], KINDS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


JOBS = [packed_ids.token_table_digest, exact_dedup.exact_copies, fingerprints.edited_likeness,
        sentence_pieces.sentence_piece_ids, personal_data.personal_data_spans, packing.packed_sequences,
        token_counts.document_token_counts, shingle_join.document_groups, license_scan.license_statements,
        line_quality.document_quality]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_odd_rows_keep_their_place_and_empty_tables_give_no_rows(spark, odd_folder, empty_folder, job):
    assert {r.doc_id for r in job(spark, odd_folder).collect()} == {7 * i for i in range(len(ODD))}
    assert job(spark, empty_folder).count() == 0


@pytest.mark.parametrize("bits", [1, 5, 16, 17, 32])
def test_packed_ids_come_back_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1003).astype(np.uint32)
    packed = packed_ids.pack(ids, bits)
    assert len(packed) == -(-1003 * bits // 8)
    assert (packed_ids.unpack(packed, bits, 0, 1003) == ids).all()
    assert (packed_ids.unpack(packed, bits, 77, 501) == ids[77:501]).all()


def test_token_table_holds_what_the_tokenizer_gives(spark, odd_folder):
    tokenizer, start = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), 0
    found = by_id(packed_ids.token_table_digest(spark, odd_folder))
    for i, text in enumerate(ODD):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        row = found[7 * i]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_counts_equal_the_tokenizer(spark, small):
    told = open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8").read()
    texts = [t or "" for t in ODD] + [r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    texts += ["aaaaaaaaaaa aaa", "======= ==", "hahahahaha" * 9]
    wanted = [len(e.ids) for e in Tokenizer.from_str(told).encode_batch(texts, add_special_tokens=False)]
    assert token_counts.MergeCounter(told).count(pa.array(texts)).tolist() == wanted


def test_sentence_pieces_equal_the_library_and_decode(spark, small):
    model = open(tokenizer_file("piece_bpe_32k.model"), "rb").read()
    encoder, library = sentence_pieces.PrefixEncoder(model), sentence_pieces.SentencePieceProcessor(model_proto=model)
    texts = [t or "" for t in ODD] + [r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    ids, lengths = encoder.encode(pa.array(texts))
    parts = np.split(ids, np.cumsum(lengths)[:-1])
    assert [p.tolist() for p in parts] == library.encode(texts, num_threads=1)
    assert [encoder.decode(p.tolist()) for p in parts] == texts


def test_the_longest_of_equal_texts_stays(spark, odd_folder):
    found = by_id(exact_dedup.exact_copies(spark, odd_folder))
    assert {i for i, r in found.items() if r.group_size > 1} == {0, 7, 14, 21, 28}
    assert [found[i].keep_id for i in (0, 7, 14, 21, 28)] == [14, 14, 14, 21, 21]
    assert found[35].text_sha256 == hashlib.sha256(b"Abc").hexdigest()


def test_of_repeated_rows_one_stays(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "a  b"), (2, "ab"), (3, "c"), (3, "c"), (3, "d")]
    docs = spark.createDataFrame([(*r, None, None, None) for r in rows], KINDS)
    kept = corpus_pipeline.keep_one_copy(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, "a  b"), (3, "c"), (3, "d")]


def test_later_files_meet_the_state_of_earlier_ones(spark, tmp_path):
    source, state = f"{tmp_path}/documents.parquet", f"{tmp_path}/state"
    for rows in ([(1, "a b"), (2, "c")], [(0, "a  b"), (3, "d")]):
        spark.createDataFrame([(*r, None, None, None) for r in rows], KINDS).write.mode("append").parquet(source)
        exact_dedup.update_text_state(spark, source, state)
    kept = {(r.keep_id, r.group_size) for r in exact_dedup.read_text_state(spark, state).collect()}
    assert kept == {(0, 2), (2, 1), (3, 1)}


def test_fingerprints_estimate_the_share_of_equal_shingles(spark, small):
    def shingles(text):
        words = re.findall("[^\x20\x09-\x0D]+", text)
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    found, ids, errors = by_id(fingerprints.edited_likeness(spark, small)), sorted(texts), []
    for i, after in zip(ids, [*ids[1:], ids[0]]):
        quarter = len(texts[i]) // 4
        edited = texts[i][: len(texts[i]) - quarter] + texts[after][:quarter]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = shingles(texts[i]), shingles(edited)
        errors.append(found[i].near_edited - (len(a & b) / len(a | b) if a | b else 1))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.05


def test_personal_data_places_count_code_points(spark):
    texts = ["😀 a@b.co_d@e.f", "4111 1111 1111 1111, 4111 1111 1111 1112", "256.1.1.1 1.2.3.4", "1" * 20_000,
             "IBAN GB82 WEST 1234 5698 7654 32", "+1 (555) 010-9999 x", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = by_id(personal_data.add_spans(docs).withColumn("spans", personal_data.listed(personal_data.F.col("spans"))))
    assert [found[i].spans for i in range(7)] == ["email:2:8,email:8:14", "card:0:19", "ip:10:17", "", "iban:5:32",
                                                  "phone:0:17", ""]
    assert by_id(personal_data.redact(docs))[0].text == "😀 [EMAIL][EMAIL]"


def test_account_numbers_end_where_their_country_says(spark):
    number, spaced = "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"  # public sample numbers
    texts = [f"{number} Please pay", f"{spaced} BIC COBADEFF", f"{spaced} 4712", f"{number} {spaced}", f"BE12 {number} A",
             f"{number}0", f"{number[:-1]}1 Please"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = by_id(personal_data.redact(docs))
    assert [found[i].text for i in range(5)] == ["[IBAN] Please pay", "[IBAN] BIC COBADEFF", "[IBAN] 4712", "[IBAN] [IBAN]",
                                                 "BE12 [IBAN] A"]
    assert [found[i].text for i in (5, 6)] == texts[5:]


def test_one_word_tells_the_kind_of_a_whole_list(spark):
    numbers = [f"{n}-45-6789" for n in range(123, 130)]  # made up for this test
    listed, far = ", ".join(numbers), " and so on" * 5
    texts = [f"SSN {listed}", f"{listed} (SSN)", f"{numbers[0]} (SSN)", listed, f"SSN {numbers[0]}{far} {numbers[1]}",
             f"{numbers[0]}{far} SSN {numbers[1]}", f"SSN {numbers[0]}, for example"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found, hidden = by_id(personal_data.redact(docs)), ", ".join(["[SSN]"] * 7)
    assert [found[i].text for i in range(7)] == [
        f"SSN {hidden}", f"{hidden} (SSN)", "[SSN] (SSN)", listed, f"SSN [SSN]{far} {numbers[1]}",
        f"{numbers[0]}{far} SSN [SSN]", "SSN [SSN], for example"]


def test_licence_phrases_and_near_statements(spark):
    texts = ["Under--the MIT license; under the mit license",
             "permission hereby granted, free of charge, to any person obtaining a copy of this software and associated "
             "documentation files, to deal in the software without restriction", "the license of a city", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = by_id(license_scan.scan_licenses(docs))
    assert [(p.start, p.label) for p in found[0].places] == [(0, "mit"), (4, "mit")]
    assert {b.label for b in found[1].blocks} == {"mit"} and not found[1].places
    assert not found[2].blocks and found[3].n_words == 0


def test_a_long_template_is_found_wherever_it_begins(spark):
    template = " ".join(f"term{i}" for i in range(200))
    docs = spark.createDataFrame([(at, "word " * at + template + " word" * 300) for at in (0, 17, 150, 399)],
                                 "doc_id bigint, text string")
    found = license_scan.scan_licenses(docs, templates={"long": template}).collect()
    assert [max((b.share for b in r.blocks), default=0) for r in found] == [1.0] * 4


def test_packing_places_every_piece_once_and_wastes_little(spark, odd_folder):
    lengths = np.minimum(2048, np.random.default_rng(1).lognormal(6, 1, 20_000).astype(int) + 1)
    histogram = {int(k): int(n) for k, n in Counter(lengths.tolist()).items()}
    plan, placed = packing.plan_sequences(histogram, 2048, rounds=20), Counter()
    for counts, times in plan:
        assert sum(length * n for length, n in counts.items()) <= 2048
        placed.update({length: n * times for length, n in counts.items()})
    assert placed == histogram and sum(t for _, t in plan) <= 1.01 * lengths.sum() / 2048 + 1
    ends: dict[int, int] = {}
    for row in packing.packed_sequences(spark, odd_folder).orderBy("sequence_id", "offset").collect():
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 2048


@pytest.mark.parametrize("pair_cost", [shingle_join.PAIR_COST, 0])     # 0: all sets meet in pairs of shingles
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, pair_cost):
    monkeypatch.setattr(shingle_join, "PAIR_COST", pair_cost)
    draw, texts = random.Random(3), ["", "a", "A", "a b c", "a b c d", "a b c d e", None]
    for size in (8, 20, 60, 150):
        base = [f"w{draw.randrange(50)}" for _ in range(size)]
        for _ in range(40):
            words = list(base)
            for _ in range(draw.randrange(4)):
                words[draw.randrange(size)] = draw.choice(["x", "y", str(draw.random())])
            texts.append(" ".join(words[: size - draw.choice([0, 0, 1, 3])]))
    sets = [{tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if (w := (t or "").lower().split()) else set()
            for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b) and b:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = by_id(shingle_join.similar_groups(
        spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), words_each=4, percent=85))
    assert [found[i].component_id if i in found else i for i in range(len(texts))] == group


def test_sets_link_by_one_shingle_whatever_else_the_corpus_holds(spark):
    texts = ["a b", "a", *["p q r s t u v w"] * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = by_id(shingle_join.similar_groups(docs, words_each=1, percent=50))
    assert {i: found[i].component_id for i in found} == {0: 0, 1: 0} | {i: 2 for i in range(2, 42)}


def test_near_copies_list_few_shingles_each(spark, monkeypatch):
    """Made-up texts: 60 near copies with 300 words, whose pairs of early shingles would be over 1,000 for each."""
    listed, keep = [], shingle_join.cut_lineage

    def note(df):
        stored = keep(df)
        listed.append(stored.count() if "sig" in df.columns else 0)
        return stored

    monkeypatch.setattr(shingle_join, "cut_lineage", note)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join([*words[:5 * (i % 30)], "x", *words[5 * (i % 30) + 1:], f"y{i}"]) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.component_id for r in shingle_join.similar_groups(docs).collect()} == {0}
    assert 0 < max(listed) <= 60 * 0.2 * 300 + 60


def test_quality_on_held_out_documents(spark, data_dir):
    scored = line_quality.document_quality(spark, f"{data_dir}/sf0.01")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").select("doc_id", "quality")
    rows = scored.filter("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50 and np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_stages_keep_the_columns_of_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").withColumn("score", personal_data.F.lit("own"))
    columns, n = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, small))
        assert docs.columns == columns and not docs.filter("score <> 'own'").count()
        assert 0.5 * n < docs.count() <= n
    assert corpus_pipeline.STAGES[-1][1](spark, docs, small).select("doc_id").distinct().count() == docs.count()
