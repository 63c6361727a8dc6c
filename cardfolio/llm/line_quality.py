"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad, judged by its own letters and words, by those of the lines beside it, and by whether its
neighbours are good.  The probabilities of the lines (forward-backward marginals), weighted by their length, make up the
quality of the document.  The field is fitted on labelled documents, whose lines all take the document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardfolio.llm.common import documents, drop_kept, spans_of_runs, starts, text_blocks, texts_of
from cardfolio.sources.tables import read_table

#: The field is fitted on at most this many labelled documents, drawn by a hash of their ids, of at most so many lines.
SAMPLE_DOCUMENTS = 2_000
SAMPLE_LINES = 200
#: Texts are scored in blocks of about this size, and their lines measured in blocks as well.
TEXT_BYTES = 2 << 20
LINE_BYTES = 1 << 20
THRESHOLD = 0.3
FEATURES = ("upper", "odd", "stops", "digits", "word_length", "repeats", "distinct", "seen", "size")


def held_out() -> Column:
    """Whether a document is never fitted on, which one in five isn't."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def text_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lines in a row, each text's number of lines, and which lines repeat one further up in theirs."""
    parts = pc.split_pattern(pc.fill_null(texts, "").cast(pa.large_string()), "\n")
    lines, per_text = parts.flatten(), np.diff(parts.offsets.to_numpy())
    same = lines.dictionary_encode().indices.to_numpy().astype(np.int64)
    seen = pc.binary_length(lines).to_numpy() > 0
    seen[np.unique(np.repeat(np.arange(len(per_text)), per_text) * (len(lines) + 1) + same, return_index=True)[1]] = False
    return lines, per_text, seen


def own_features(lines: pa.Array, seen: np.ndarray) -> np.ndarray:
    """The features of each line by itself."""
    lines = pc.replace_substring(lines, "\n", "")  # a copy that begins at the start of its buffer
    n, size = len(lines), pc.binary_length(lines).to_numpy().astype(np.int64)
    filled, raw = size > 0, np.frombuffer(lines.buffers()[2] or b"", np.uint8)[: int(size.sum())]
    begins = starts(size)[:-1][filled]

    def share(chars: bytes) -> np.ndarray:
        flags, found = np.zeros(256, np.int8), np.zeros(n)
        flags[np.frombuffer(chars, np.uint8)] = 1
        if len(begins):
            found[filled] = np.add.reduceat(flags[raw], begins, dtype=np.int64) / size[filled]
        return found

    words = pc.split_pattern(lines, " ")
    n_words = np.diff(words.offsets.to_numpy())
    coded = words.flatten().dictionary_encode()
    code, line = coded.indices.to_numpy().astype(np.int64), np.repeat(np.arange(n), n_words)
    again = (code[1:] == code[:-1]) & (line[1:] == line[:-1])
    different = np.unique(line * (len(coded.dictionary) + 1) + code) // (len(coded.dictionary) + 1)
    return np.column_stack([
        share(bytes(range(65, 91))), share(b"!\"#$%&*+/<=>@\\^_`{|}~"), share(b".,;:?"), share(b"0123456789"),
        np.minimum(size / n_words, 30) / 10, np.bincount(line[1:][again], minlength=n) / n_words,
        np.bincount(different, minlength=n) / n_words, seen, np.log1p(n_words) / 5])


def line_features(lines: pa.Array, per_text: np.ndarray, seen: np.ndarray) -> Iterator[np.ndarray]:
    """Features of all lines with those of the lines beside them, in blocks of bounded size."""
    size, n = pc.binary_length(lines).to_numpy().astype(np.int64) + 32, len(lines)  # short lines count for more
    edge, ends = np.zeros(n + 1, bool), starts(per_text)
    edge[ends] = True
    for a, b in spans_of_runs((np.cumsum(size) - size) // LINE_BYTES):
        low, high = max(a - 1, 0), min(b + 1, n)
        own, here = own_features(lines.slice(low, high - low), seen[low:high]), np.arange(a, b)
        before, after = here - ~edge[a:b], here + ~edge[a + 1:b + 1]  # at the edge of a text, the line itself
        yield np.column_stack([own[here - low], own[before - low], own[after - low], np.ones(b - a)])


@dataclass
class LineField:
    """Weights of a line's features for being good, and of good and bad neighbours."""

    weights: np.ndarray
    links: np.ndarray  # 2 by 2: from bad or good to bad or good
    center: np.ndarray
    scale: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """How much each line by itself speaks for being good."""
        return ((features - self.center) / self.scale) @ self.weights

    def marginals(self, good: np.ndarray, per_text: np.ndarray, count: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability to be good from the scores of all, and if asked for, the expected pairs of neighbours.

        Runs over line numbers, for all texts that have such a line at once.
        """
        score = np.clip(good, -30, 30)
        order = np.argsort(-per_text, kind="stable")
        first, sizes = starts(per_text)[:-1][order], per_text[order]
        active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0] if len(sizes) else 0), side="right")
        # The logarithm of how much likelier good is than bad, from all lines up to this one and from this one on.
        so_far, onward, link = score.copy(), score.copy(), np.exp(self.links)
        for step, k in enumerate(active[1:].tolist(), 1):
            here = first[:k] + step
            odds = np.exp(so_far[here - 1])
            so_far[here] += np.log((link[0, 1] + link[1, 1] * odds) / (link[0, 0] + link[1, 0] * odds))
        for step, k in reversed(list(enumerate(active[1:].tolist(), 1))):
            here = first[:k] + step
            odds = np.exp(onward[here])
            onward[here - 1] += np.log((link[1, 0] + link[1, 1] * odds) / (link[0, 0] + link[0, 1] * odds))
        pairs = np.zeros((2, 2))
        if count:
            here = np.delete(np.arange(len(score)), first)
            both = (so_far[here - 1, None, None] * [[0], [1]] + self.links + onward[here, None, None] * [0, 1])
            both = np.exp(both - both.max((1, 2), keepdims=True))
            pairs = (both / both.sum((1, 2), keepdims=True)).sum(0)
        return 1 / (1 + np.exp(np.clip(score - so_far - onward, -50, 50))), pairs

    def quality(self, texts: pa.Array) -> np.ndarray:
        """Quality of each text, 0 to 1; a null text counts as an empty line."""
        if not len(texts):
            return np.zeros(0)
        lines, per_text, seen = text_lines(texts)
        good = np.concatenate([self.scores(block) for block in line_features(lines, per_text, seen)])
        good, _ = self.marginals(good, per_text)
        weight, begins = pc.binary_length(lines).to_numpy().astype(np.int64) + 1, starts(per_text)[:-1]
        return np.add.reduceat(good * weight, begins) / np.add.reduceat(weight, begins)


def fit_field(features: np.ndarray, per_text: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.1,
              decay: float = 1e-3) -> LineField:
    """Fit by gradient steps on the mean log-likelihood of the lines; without labelled texts every weight is 0."""
    width = 3 * len(FEATURES) + 1
    field = LineField(np.zeros(width), np.zeros((2, 2)), np.zeros(width), np.ones(width))
    if not len(labels):
        return field
    field.center, field.scale = features.mean(0), features.std(0) + 1e-3
    field.center[-1], field.scale[-1] = 0, 1
    truth = np.repeat(labels, per_text).astype(float)
    share = 1 / np.repeat(per_text, per_text)  # every document counts alike
    standard = (features - field.center) / field.scale
    linked = np.array([[((per_text - 1) * (labels == 0)).sum(), 0], [0, ((per_text - 1) * (labels == 1)).sum()]], float)
    steps = [(field.weights, np.zeros(width), np.zeros(width)), (field.links, np.zeros((2, 2)), np.zeros((2, 2)))]
    for turn in range(1, rounds + 1):
        good, pairs = field.marginals(standard @ field.weights, per_text, count=True)
        slopes = (standard.T @ ((truth - good) * share) / len(labels), (linked - pairs) / len(truth))
        for (value, mean, spread), slope in zip(steps, slopes):  # steps of adaptive size
            slope = slope - decay * value
            mean += 0.1 * (slope - mean)
            spread += 0.01 * (slope**2 - spread)
            value += rate * (mean / (1 - 0.9**turn)) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-8)
    return field


def fit_on_labels(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS,
                  longest: int = SAMPLE_LINES) -> LineField:
    """Fit on at most ``sample`` documents with a ``quality`` label (0 or 1) that aren't held out.

    Only documents of at most ``longest`` lines are fitted on, so that no single one makes up much of the sample.  Rows
    without a label or an id are passed over; a document with several labels takes the highest.  Features are taken on
    the executors; no text comes to the driver.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            lines, per_text, seen = text_lines(batch.column("text"))
            told = np.concatenate(list(line_features(lines, per_text, seen)))
            rows = [told[a:b].tobytes() for a, b in zip(starts(per_text)[:-1].tolist(), starts(per_text)[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], ["label", "lines"])

    drawn = (labels.filter(~held_out() & F.col("quality").isin(0, 1))
             .groupBy("doc_id").agg(F.max("quality").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    n_lines = F.size(F.split("text", "\n"))
    rows = (texts_of(docs).join(F.broadcast(drawn), "doc_id").filter(n_lines <= longest)  # at most ``sample`` rows
            .orderBy(F.xxhash64("doc_id"), "text").limit(sample).select(F.col("label").cast("bigint"), "text")
            .mapInArrow(measure, "label bigint, lines binary").toArrow())
    width = 3 * len(FEATURES) + 1
    features = np.frombuffer(b"".join(rows["lines"].to_pylist()), np.float64).reshape(-1, width)
    per_text = pc.binary_length(rows["lines"]).to_numpy().astype(np.int64) // (8 * width)
    return fit_field(features, per_text, rows["label"].to_numpy())


def score_documents(docs: DataFrame, field: LineField, out: str = "score") -> DataFrame:
    """Add column ``out``, the quality of ``text``, to all rows of ``docs``; a column of that name is replaced."""
    docs = docs.drop(out)
    names = [*docs.columns, out]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drop_kept()
        for batch in text_blocks(batches, max_bytes=TEXT_BYTES):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(field.quality(batch.column("text")))], names)

    return docs.mapInArrow(score, docs.withColumn(out, F.lit(0.0)).schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, fitted on the labels table of the same folder."""
    docs = documents(spark, folder)
    scored = score_documents(docs, fit_on_labels(docs, read_table(spark, folder, "labels"))).drop("text")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
