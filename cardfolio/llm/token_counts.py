"""Token counts of whole texts, by merging the symbols of many words at once.

The words of a batch lie in one row of symbols.  In each round every word has its lowest-ranked pair merged, at all the
places where it stands, and words without a pair leave; the symbols that a word then has are its tokens.  Only distinct
pieces of text are merged, and the counts of recent ones are kept.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardfolio.llm.common import documents, starts, text_blocks, texts_of, tokenizer_file
from cardfolio.llm.pieces import KEPT_PIECES, LONGEST_KEPT, split_pieces

#: The public split pattern of this family of byte-level vocabularies.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NONE = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter by which byte-level vocabularies write each byte: itself if it prints, else one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in prints)}
    return [others.get(b, chr(b)) for b in range(256)]


class MergeCounter:
    """Counts the tokens of texts under a byte-level vocabulary with ranked merges."""

    def __init__(self, tokenizer_json: str):
        told = json.loads(tokenizer_json)
        vocab = told["model"]["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in told["model"]["merges"]]
        self.width = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        self.made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.letters = np.array([vocab[x] for x in byte_letters()], np.int64)
        special = "|".join(regex.escape(t["content"]) for t in told["added_tokens"])
        self.special = regex.compile(f"({special})") if special else None
        self.words = regex.compile(WORDS)
        self.kept: dict[str, int] = {}

    def symbols(self, words: list[bytes]) -> np.ndarray:
        """Symbols that remain of each word once no pair of neighbours can be merged."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        counts, word = np.zeros(len(words), np.int64), np.repeat(np.arange(len(words)), lengths)
        row = self.letters[np.frombuffer(b"".join(words), np.uint8)]
        while len(row):
            key = row[:-1] * self.width + row[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.where((self.keys[at] == key) & (word[1:] == word[:-1]), self.ranks[at], NONE)
            rank = np.append(rank, NONE)
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(begins, len(row)))
            lowest = np.minimum.reduceat(rank, begins)
            counts[word[begins]] = sizes
            lowest = np.repeat(lowest, sizes)
            merged = np.flatnonzero((rank == lowest) & (rank != NONE))
            # In a run such as "aaaa" neighbouring places overlap: every second one merges, from the left.
            run = np.maximum.accumulate(np.where(np.diff(merged, prepend=-2) != 1, np.arange(len(merged)), 0))
            merged = merged[(np.arange(len(merged)) - run) % 2 == 0]
            row[merged] = self.made[rank[merged]]
            stays = lowest != NONE
            stays[merged + 1] = False
            row, word = row[stays], word[stays]
        return counts

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        if not len(texts):
            return np.zeros(0, np.int64)
        distinct, codes, per_text = split_pieces(texts)
        pieces = distinct.to_pylist()
        counts = np.fromiter((self.kept.get(p, -1) for p in pieces), np.int64, len(pieces))
        missing = np.flatnonzero(counts < 0)
        if len(self.kept) + len(missing) > KEPT_PIECES:
            self.kept = {}
        words, owners = [], []
        counts[missing] = 0
        for i in missing.tolist():
            parts = self.special.split(pieces[i]) if self.special else [pieces[i]]
            counts[i] += len(parts) // 2  # every second part is a special string, which is one token
            for part in parts[::2]:
                found = self.words.findall(part)
                words += found
                owners += [i] * len(found)
        if words:
            np.add.at(counts, np.array(owners), self.symbols([w.encode() for w in words]))
        self.kept.update((pieces[i], int(counts[i])) for i in missing.tolist() if len(pieces[i]) <= LONGEST_KEPT)
        return np.diff(starts(counts[codes])[starts(per_text)])


@lru_cache(maxsize=2)
def merge_counter(tokenizer_json: str) -> MergeCounter:
    """One counter for each vocabulary and Python worker."""
    return MergeCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each row; a null text counts as empty and has none."""
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # one vocabulary file

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = merge_counter(shipped.value)
        for batch in text_blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counter.count(batch.column("text")))],
                ["doc_id", "n_bytes", "n_tokens"])

    sized = texts_of(docs).withColumn("n_bytes", F.octet_length("text").cast("bigint"))
    return sized.mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, folder: str, limit: int = 512, tokenizer: str = "byte_bpe_50k.json",
                          tokenizer_folder: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    with open(tokenizer_file(tokenizer, tokenizer_folder), encoding="utf-8") as file:
        counted = count_tokens(documents(spark, folder), file.read())
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
