"""Best-fit packing of tokenised documents into sequences of fixed length.

The histogram of piece lengths has at most as many entries as a sequence has tokens, whatever the number of documents.
A configuration is a multiset of lengths that fits one sequence.  Multiplicative weights solve the linear program that
covers the histogram with the fewest configurations: each round prices the lengths, a knapsack finds the configuration
of highest price, and the lengths that it holds become cheaper.  The configurations found are
rounded down to whole sequences, and best-fit decreasing packs what is left.  Pieces then take their places by their
rank among pieces of equal length, which needs no list of sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardfolio.llm.common import FEW_ROWS, documents, drop_kept, starts, text_blocks, texts_of, tokenizer_file
from cardfolio.llm.packed_ids import id_bits, pack, unpack
from cardfolio.llm.pieces import piece_encoder
from cardfolio.session import cut_lineage, session_settings

#: Texts are encoded in blocks of about this size, which bounds what a worker holds besides its encoder.
TEXT_BYTES = 3 << 20
#: The same, and the pieces that an encoder keeps, where other stages of a job have filled the executors' memory: a third
#: less memory for a quarter more time.
LEAN_TEXT_BYTES, LEAN_PIECES = 1 << 20, 200_000
PIECES = "writer bigint, nth bigint, doc_id bigint, piece int, start bigint, length bigint, packed binary"


def cut_pieces(docs: DataFrame, tokenizer_json: str, size: int, end_id: int, bits: int,
               lean: bool = False) -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and cut those longer than ``size`` into pieces.

    ``writer`` numbers the task and ``nth`` the piece among its task's pieces of equal length.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # one vocabulary file

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, writer = piece_encoder(shipped.value, LEAN_PIECES if lean else None), np.zeros(size + 1, np.int64), None
        for batch in text_blocks(batches, max_bytes=LEAN_TEXT_BYTES if lean else TEXT_BYTES):
            writer = writer if writer is not None else batch.column("writer")[0].as_py()
            ids, lengths = encoder.encode(batch.column("text"))
            n_pieces = lengths // size + 1
            doc = np.repeat(np.arange(len(lengths)), n_pieces)
            piece = np.arange(len(doc)) - np.repeat(starts(n_pieces)[:-1], n_pieces)
            length = np.minimum(size, lengths[doc] + 1 - piece * size)
            begins = starts(lengths)[doc] + piece * size
            order = np.argsort(length, kind="stable")
            counts = np.bincount(length, minlength=size + 1)
            nth = np.empty(len(doc), np.int64)
            nth[order] = np.arange(len(doc)) - np.repeat(starts(counts)[:-1], counts) + seen[length[order]]
            seen += counts
            packed = [pack(np.append(ids[b:b + n - 1], end_id) if last else ids[b:b + n], bits) for b, n, last in
                      zip(begins.tolist(), length.tolist(), (piece == n_pieces[doc] - 1).tolist())]
            yield pa.RecordBatch.from_pydict({
                "writer": pa.array(np.full(len(doc), writer)), "nth": pa.array(nth),
                "doc_id": batch.column("doc_id").take(pa.array(doc)), "piece": pa.array(piece.astype(np.int32)),
                "start": pa.array(piece * size), "length": pa.array(length), "packed": pa.array(packed, pa.binary())})

    tagged = texts_of(docs).withColumn("writer", F.spark_partition_id().cast("bigint"))
    return tagged.mapInArrow(cut, PIECES)


def stored_pieces(docs: DataFrame, tokenizer_json: str, size: int, end_id: int,
                  lean: bool = False) -> tuple[DataFrame, int]:
    """The pieces of all texts as a stored table, and the bits that each of their ids takes."""
    bits = id_bits(tokenizer_json, end_id)
    with session_settings(docs.sparkSession, FEW_ROWS):
        return cut_lineage(cut_pieces(docs, tokenizer_json, size, end_id, bits, lean)), bits


def best_configuration(price: np.ndarray, lengths: np.ndarray, size: int) -> dict[int, int]:
    """Number of pieces of each length that fit ``size`` at the highest total price: a knapsack with repeats.

    A length stands for items of 1, 2, 4, ... of its pieces, so that any number of them can be taken.
    """
    best, items, taken = np.zeros(size + 1), [], []
    for k, length in enumerate(lengths.tolist()):
        copies = 1
        while copies * length <= size:
            offer = best[: size + 1 - copies * length] + copies * price[k]
            better = offer > best[copies * length:]
            np.maximum(best[copies * length:], offer, out=best[copies * length:])
            items.append((length, copies))
            taken.append(better)
            copies *= 2
    counts: dict[int, int] = {}
    space = size
    for (length, copies), better in zip(reversed(items), reversed(taken)):
        if space >= copies * length and better[space - copies * length]:
            counts[length] = counts.get(length, 0) + copies
            space -= copies * length
    return counts


def covering_configurations(histogram: dict[int, int], size: int, rounds: int,
                            rate: float = 1.0, power: float = 1.1) -> list[tuple[dict[int, int], float]]:
    """Configurations and their fractional numbers of sequences, by multiplicative weights.

    Long pieces start a little dearer than their share of a sequence, and a length gets cheaper with the share of its
    pieces that is covered.  Each round takes the best configuration at these prices as often as the scarcest of its
    lengths allows.
    """
    lengths = np.array(sorted(histogram))
    pieces = np.array([histogram[x] for x in lengths.tolist()], float)
    place, covered, found = {x: k for k, x in enumerate(lengths.tolist())}, np.zeros(len(lengths)), []
    for _ in range(rounds):
        left = covered < 1 - 1e-9
        if not left.any():
            break
        price = lengths[left] ** power * np.exp(-rate * covered[left])
        counts = best_configuration(price, lengths[left], size)
        at, each = np.array([place[x] for x in counts]), np.array(list(counts.values()))
        times = float(((1 - covered[at]) * pieces[at] / each).min())
        covered[at] += each * times / pieces[at]
        found.append((counts, times))
    return found


def best_fit(histogram: dict[int, int], size: int) -> list[tuple[dict[int, int], int]]:
    """Best-fit decreasing on a histogram: sequences that hold the same lengths are filled together."""
    open_by_space: dict[int, list[tuple[dict[int, int], int]]] = {size: []}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            space = min((s for s, groups in open_by_space.items() if s >= length and groups), default=None)
            held, times = open_by_space[space].pop() if space is not None else ({}, left)
            space = size if space is None else space
            each = min(space // length, left)
            filled = min(times, left // each)
            open_by_space.setdefault(space - each * length, []).append((held | {length: each}, filled))
            if times > filled and held:
                open_by_space[space].append((held, times - filled))
            left -= filled * each
    return [group for groups in open_by_space.values() for group in groups]


def plan_sequences(histogram: dict[int, int], size: int, rounds: int = 100) -> list[tuple[dict[int, int], int]]:
    """Which lengths share a sequence, and how many such sequences there are; every piece has exactly one place."""
    left, plan = dict(histogram), []
    for counts, times in covering_configurations(histogram, size, rounds):
        whole = min(int(times), *(left[x] // n for x, n in counts.items()))
        if whole and sum(x * n for x, n in counts.items()) == size:  # best fit does no worse on any other
            plan.append((counts, whole))
            left = {x: n - whole * counts.get(x, 0) for x, n in left.items()}
    return plan + best_fit({x: n for x, n in left.items() if n}, size)


def slots_of(plan: list[tuple[dict[int, int], int]]) -> dict[int, tuple[np.ndarray, ...]]:
    """By length: the first rank that each group of sequences takes, its first sequence, pieces in each, and offset."""
    slots: dict[int, list[tuple[int, ...]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for counts, times in plan:
        offset = 0
        for length, each in counts.items():
            slots.setdefault(length, []).append((used.get(length, 0), sequence, each, offset))
            used[length] = used.get(length, 0) + each * times
            offset += length * each
        sequence += times
    return {length: tuple(np.array(rows, np.int64).T) for length, rows in slots.items()}


def place_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces (``writer``, ``nth``, ``length`` and others)."""
    counts = pieces.groupBy("writer", "length").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # ``size`` rows
    slots = slots_of(plan_sequences(histogram, size)) if histogram else {}
    earlier = Window.partitionBy("length").orderBy("writer").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("writer", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ahead"))
    ranked = pieces.join(offsets, ["writer", "length"]).withColumn("rank", F.col("nth") + F.col("ahead"))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        drop_kept()
        for frame in frames:
            rank, length = frame["rank"].to_numpy(), frame["length"].to_numpy()
            sequence, offset = np.zeros(len(frame), np.int64), np.zeros(len(frame), np.int64)
            for x in np.unique(length):
                at = np.flatnonzero(length == x)
                first, begins, each, begin_offset = slots[x]
                group = np.searchsorted(first, rank[at], side="right") - 1
                turn = rank[at] - first[group]
                sequence[at] = begins[group] + turn // each[group]
                offset[at] = begin_offset[group] + turn % each[group] * x
            yield frame.assign(sequence_id=sequence, offset=offset)[names]

    kept = pieces.drop("writer", "nth")
    names = [*kept.columns, "sequence_id", "offset"]
    return ranked.mapInPandas(place, kept.withColumns({n: F.lit(0).cast("bigint") for n in names[-2:]}).schema)


def id_checksums(pieces: DataFrame, bits: int) -> DataFrame:
    """Put ``ids_crc32``, the checksum of the ids as 32-bit integers, in the place of ``packed``."""
    import zlib

    def sums(lengths: pd.Series, packed: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(unpack(p, bits, 0, n).tobytes()) for n, p in zip(lengths, packed)], dtype="int64")

    crc = F.pandas_udf(sums, "bigint")
    return pieces.withColumn("ids_crc32", crc("length", "packed")).drop("packed")


def pack_documents(docs: DataFrame, tokenizer_json: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Pieces of all documents with their packed ids and their places in sequences of at most ``size`` tokens.

    A null or empty text is one piece with the end id alone; rows that share a ``doc_id`` are packed each by itself.
    """
    return place_pieces(stored_pieces(docs, tokenizer_json, size, end_id, lean=True)[0], size)


def packed_sequences(spark: SparkSession, folder: str, size: int = 2048, tokenizer: str = "word_bpe_49k.json",
                     tokenizer_folder: str | None = None, end_id: int = 0) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    with open(tokenizer_file(tokenizer, tokenizer_folder), encoding="utf-8") as file:
        tokenizer_json = file.read()
    stored, bits = stored_pieces(documents(spark, folder), tokenizer_json, size, end_id)
    return place_pieces(id_checksums(stored, bits), size)
