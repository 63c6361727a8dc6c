"""Passages of benchmark items in documents, found by winnowing.

Every run of ``span`` words is told by the least hash among its shorter runs (grams).  Neighbouring runs mostly share
it, so that a text keeps few grams, and a passage of ``span`` words that stands in an item and in a document leaves the
same gram in both.  Grams that meet are extended word by word to both sides, and what agrees for ``span`` words is a hit.

The grams of items set bits in a filter of fixed size.  It goes to all tasks that read documents, and only grams that
pass it are joined with those of items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardfolio.llm.common import spans_of_runs, starts, text_blocks
from cardfolio.llm.shingle_join import mix
from cardfolio.session import cut_lineage
from cardfolio.sources.tables import read_table

#: The filter has 2^24 bits (2 MB).  With more grams than that it lets more through, and results stay the same.
FILTER_BITS = 24
#: Every byte as words hold it: A-Z lower-cased, digits, letters and all beyond ASCII kept, any other a blank.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
GRAM = "span int, gram bigint, at bigint, before array<string>, onward array<string>"
GRAM_TYPES = [("span", pa.int32()), ("gram", pa.int64()), ("at", pa.int64()), ("before", pa.list_(pa.string())),
              ("onward", pa.list_(pa.string()))]


def folded_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in a row, lower-cased, and where each text's words begin (with the total at the end)."""
    texts = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), "\n", " ")  # begins its own buffer
    _, offsets, data = texts.buffers()
    folded = pa.py_buffer(data.to_pybytes().translate(FOLDED))
    split = pc.ascii_split_whitespace(pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, folded]))
    flat = split.flatten()
    real = pc.greater(pc.binary_length(flat), 0)
    return flat.filter(real), starts(real.to_numpy(zero_copy_only=False))[split.offsets.to_numpy()]


def word_hashes(words: pa.Array) -> np.ndarray:
    coded = words.dictionary_encode()
    hashed = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return hashed[coded.indices.to_numpy()] if len(words) else np.zeros(0, np.uint64)


def gram_size(span: int) -> int:
    """Words in a gram, about half of those in the span."""
    return (span + 1) // 2


def winnow(hashes: np.ndarray, begins: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the grams that tell the runs of ``span`` words; no run crosses the end of a text."""
    n_runs = np.maximum(np.diff(begins) - span + 1, 0)
    at = np.arange(n_runs.sum()) + np.repeat(begins[:-1] - starts(n_runs)[:-1], n_runs)
    if not len(at):
        return at, np.zeros(0, np.uint64)
    size = gram_size(span)
    gram = np.full(len(hashes) - size + 1, span, np.uint64)
    for k in range(size):
        gram = mix(gram ^ hashes[k:k + len(gram)])
    least, place = gram[at], at.copy()
    for k in range(1, span - size + 1):
        here = gram[at + k]
        lower = here <= least
        least[lower], place[lower] = here[lower], at[lower] + k
    place = np.unique(place)
    return place, gram[place]


def word_lists(words: pa.Array, first: np.ndarray, lengths: np.ndarray, step: int = 1) -> pa.Array:
    """Lists of ``lengths`` words each, from the ``first`` on, or back from it with a ``step`` of -1."""
    ends = starts(lengths)
    picks = np.repeat(first, lengths) + step * (np.arange(ends[-1]) - np.repeat(ends[:-1], lengths))
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), words.take(pa.array(picks)).cast(pa.string()))


def gram_rows(words: pa.Array, begins: np.ndarray, place: np.ndarray, gram: np.ndarray, span: int) -> dict:
    """Columns of GRAM for grams at ``place``, with the words beside them that a run of ``span`` words can reach."""
    text = np.searchsorted(begins, place, side="right") - 1
    back = np.minimum(place - begins[text], span - gram_size(span))
    onward = np.minimum(begins[text + 1] - place, span)
    return {"span": pa.array(np.full(len(place), span, np.int32)), "gram": pa.array(gram.view(np.int64)),
            "at": pa.array(place - begins[text]), "before": word_lists(words, place - 1, back, -1),
            "onward": word_lists(words, place, onward)}


def item_grams(items: DataFrame, span: int) -> DataFrame:
    """Grams of all items, each with the ids of the items that hold it with the same words beside it.

    An item of fewer than ``span`` words, but not none, is one run.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            words, begins = folded_words(batch.column("text"))
            n_words = np.minimum(np.diff(begins), span)
            order = np.argsort(n_words, kind="stable")
            for a, b in spans_of_runs(n_words[order]):
                if not n_words[order[a]]:
                    continue
                picked = np.sort(order[a:b])
                lengths = np.diff(begins)[picked]
                ends = starts(lengths)
                own = words.take(pa.array(np.arange(ends[-1]) + np.repeat(begins[picked] - ends[:-1], lengths)))
                size = int(n_words[order[a]])
                place, gram = winnow(word_hashes(own), ends, size)
                item = batch.column("item").take(pa.array(picked[np.searchsorted(ends, place, side="right") - 1]))
                yield pa.RecordBatch.from_pydict({"item": item} | gram_rows(own, ends, place, gram, size))

    named = items.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    found = named.filter("item is not null").mapInArrow(find, f"item string, {GRAM}")
    return found.groupBy("span", "gram", "before", "onward").agg(F.collect_set("item").alias("items"))


def gram_filter(grams: DataFrame) -> np.ndarray:
    """One bit for every value that the upper FILTER_BITS of a gram can take, set if an item has such a gram."""
    value = F.shiftrightunsigned("gram", 64 - FILTER_BITS)
    found = (grams.groupBy(F.shiftright(value, 15).alias("part"))
             .agg(F.bitmap_construct_agg(value.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits")).collect())
    bits = np.zeros((1 << FILTER_BITS - 15, 1 << 12), np.uint8)  # that many rows at most
    for row in found:
        bits[row.part] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def document_grams(docs: DataFrame, grams: DataFrame) -> DataFrame:
    """For each row of ``docs`` one row with its ``n_words``, and one for each of its grams that pass the filter.

    ``row`` numbers the rows of ``docs``, and tells them apart when they repeat an id.
    """
    spans = sorted(r.span for r in grams.select("span").distinct().collect())  # no more than the words in a run
    shipped = docs.sparkSession.sparkContext.broadcast(gram_filter(grams))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shipped.value
        for batch in text_blocks(batches):
            words, begins = folded_words(batch.column("text"))
            told = {name: batch.column(name) for name in ("row", "doc_id")}
            yield pa.RecordBatch.from_pydict(
                told | {"n_words": pa.array(np.diff(begins))} | {n: pa.nulls(batch.num_rows, t) for n, t in GRAM_TYPES})
            hashes = word_hashes(words)
            for span in spans:
                place, gram = winnow(hashes, begins, span)
                value = gram >> np.uint64(64 - FILTER_BITS)
                passes = bits[value >> np.uint64(3)] >> (value & np.uint64(7)).astype(np.uint8) & 1 == 1
                place, gram = place[passes], gram[passes]
                text = pa.array(np.searchsorted(begins, place, side="right") - 1)
                yield pa.RecordBatch.from_pydict(
                    {name: column.take(text) for name, column in told.items()}
                    | {"n_words": pa.nulls(len(place), pa.int64())} | gram_rows(words, begins, place, gram, span))

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string").alias("text"))
    told = rows.drop("text").withColumn("n_words", F.lit(None).cast("bigint"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in told.schema)
    return rows.mapInArrow(find, f"{schema}, {GRAM}")


def agreeing(a: str, b: str) -> Column:
    """How many words two lists have in common from their beginning on."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))  # the shorter list goes on with nulls
    return F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.size(a))


def benchmark_passages(docs: DataFrame, items: DataFrame, span: int = 10) -> DataFrame:
    """Which words of each document stand in a run of ``span`` words that an item has too.

    Takes ``doc_id`` and ``text`` of ``docs``, and ``item_id`` and ``text`` of ``items``; other columns aren't read.
    Gives one row for each row of ``docs``, also for those that repeat an id: ``doc_id``, ``n_words``, ``n_hit`` (words
    in such runs) and ``items`` (sorted ids, as strings, of the items that have them).  Null and empty texts have no
    words and no hits.  Items without an id or without words are passed over, and an item that repeats counts once.
    """
    grams = cut_lineage(item_grams(items, span))
    found = cut_lineage(document_grams(docs, grams))
    ours = found.filter("gram is not null").select("row", "at", "span", "gram", F.col("before").alias("b"),
                                                   F.col("onward").alias("o"))
    met = (ours.join(grams, ["span", "gram"])
           .select("row", "span", "at", "items", agreeing("b", "before").alias("back"),
                   agreeing("o", "onward").alias("ahead"))
           .filter("back + ahead >= span"))
    hits = met.groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct((F.col("at") - F.col("back")).alias("a"),
                                            (F.col("at") + F.col("ahead")).alias("z")))).alias("runs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    nothing = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end"))
    covered = F.aggregate("runs", nothing, lambda done, run: F.struct(
        (done["n"] + F.greatest(run["z"] - F.greatest(run["a"], done["end"]), F.lit(0))).alias("n"),
        F.greatest(run["z"], done["end"]).alias("end")))
    return (found.filter("n_words is not null").select("row", "doc_id", "n_words")
            .join(hits.select("row", covered["n"].alias("n_hit"), "items"), "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark table of the same folder, and in which items."""
    found = benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
