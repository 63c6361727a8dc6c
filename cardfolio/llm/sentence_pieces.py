"""SentencePiece ids of whole texts and back, sharing the work of words that begin alike.

Words, each with the mark of the space before it, are encoded once per batch.  They are sorted, so that neighbours share
their beginning as in a trie, and a forward pass over a word's letters keeps the best last piece of every prefix: the
next word goes on from the prefix that both have.

With merge-ranked (BPE) vocabularies the highest sum of scores is not what the library gives.  The best last piece of a
prefix is then the one that merging would leave there: the piece that still stands apart from the one before it when
both are merged anew.  Each pair of pieces is tried once and remembered.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from cardfolio.llm.common import documents, gather_runs, starts, text_blocks, texts_of, tokenizer_file
from cardfolio.llm.pieces import CUT, KEPT_PIECES, cut_pieces

SPACE = "▁"
KEPT_PAIRS = 600_000


class PrefixEncoder:
    """Encodes and decodes with the vocabulary of a SentencePiece model with merges and single bytes."""

    def __init__(self, model: bytes):
        told = SentencePieceProcessor(model_proto=model)
        every = range(told.get_piece_size())
        self.pieces = [told.id_to_piece(i) for i in every]
        self.ids = {self.pieces[i]: i for i in every
                    if not (told.is_byte(i) or told.is_control(i) or told.is_unknown(i))}
        self.scores = {piece: told.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = [told.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        values = {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.values = [values.get(i, b"" if told.is_control(i) else self.pieces[i].encode()) for i in every]
        self.longest = max(map(len, self.ids))
        self.apart: dict[tuple[str, str], bool] = {}
        self.kept: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Merge neighbours by score, the leftmost first among equals."""
        parts = list(text)
        while True:
            found = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not found:
                return parts
            i = min(found)[1]
            parts[i: i + 2] = [parts[i] + parts[i + 1]]

    def stand_apart(self, a: str, b: str) -> bool:
        """Whether merging leaves a piece before another as they are."""
        if (a, b) not in self.apart:
            if len(self.apart) >= KEPT_PAIRS:
                self.apart = {}
            self.apart[a, b] = self.merge(a + b) == [a, b]
        return self.apart[a, b]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each marked word as 32-bit integers."""
        out: list[bytes] = [b""] * len(words)
        before, last = "", [""]  # last[n]: the last piece of the first n letters
        for k in sorted(range(len(words)), key=words.__getitem__):
            word = words[k]
            del last[len(commonprefix((before, word))) + 1:]
            for end in range(len(last), len(word) + 1):
                for begin in range(max(0, end - self.longest), end):
                    piece = word[begin:end]
                    if (piece in self.ids or end - begin == 1) and (not begin or self.stand_apart(last[begin], piece)):
                        last.append(piece)
                        break
            ids, end, before = [], len(word), word
            while end:
                piece = last[end]
                ids.append([self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode()])
                end -= len(piece)
            out[k] = np.array([i for part in reversed(ids) for i in part], np.int32).tobytes()
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row and each text's number of ids; an empty or null text has none."""
        if not len(texts):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        texts = pc.replace_substring_regex(texts, r"\A([\s\S])", r" \1")
        cut = pc.replace_substring(pc.replace_substring_regex(texts, "([^ ]) ", f"\\1{CUT} "), "\n", f"{CUT}\n{CUT}")
        words, codes, per_text = cut_pieces(texts, cut, pc.match_substring(texts, CUT))
        words = pc.replace_substring(words, " ", SPACE).to_pylist()
        found = list(map(self.kept.get, words))
        missing = [i for i, x in enumerate(found) if x is None]
        if len(self.kept) + len(missing) > KEPT_PIECES:
            self.kept = {}
        for i, ids in zip(missing, self.encode_words([words[i] for i in missing])):
            found[i] = ids
            if len(words[i]) < 48:
                self.kept[words[i]] = ids
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids, lengths = gather_runs(np.frombuffer(b"".join(found), np.int32), starts(sizes), codes)
        return ids, np.diff(starts(lengths)[starts(per_text)])

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for; bytes that make up no letter become the replacement character."""
        text = b"".join(map(self.values.__getitem__, ids)).decode("utf-8", "replace")
        return text.replace(SPACE, " ").removeprefix(" ")


@lru_cache(maxsize=2)
def prefix_encoder(model: bytes) -> PrefixEncoder:
    """One encoder for each model and Python worker."""
    return PrefixEncoder(model)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``ids``, and ``round_trip``: whether the ids decode to the same text.

    A null text counts as empty.  A text that itself holds the space mark is encoded, but decodes to a space there.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)  # one vocabulary file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = prefix_encoder(shipped.value)
        for batch in text_blocks(batches):
            ids, lengths = encoder.encode(batch.column("text"))
            ends = starts(lengths).tolist()
            same = [encoder.decode(ids[a:b].tolist()) == text.as_py()
                    for a, b, text in zip(ends, ends[1:], batch.column("text"))]
            listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), listed, pa.array(same)],
                                             ["doc_id", "ids", "round_trip"])

    return texts_of(docs).mapInArrow(encode, "doc_id bigint, ids array<int>, round_trip boolean")


def sentence_piece_ids(spark: SparkSession, folder: str, model: str = "piece_bpe_32k.model",
                       tokenizer_folder: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, each checked by decoding it."""
    with open(tokenizer_file(model, tokenizer_folder), "rb") as file:
        return encode_documents(documents(spark, folder), file.read())
