"""Similarity join of documents on their word shingles, with groups of linked documents.

Two documents link when the shingles they share are at least a given percentage of all that they have.  Only shingles
that stand in two documents or more can be shared, and each document keeps these, ordered by the number of documents
that hold them, rarest first.  Documents that link must then meet early in that order, so each lists the shingles at its
beginning.

Documents that list the same shingle are first compared with one of their number, the one with the fewest rare shingles.
What links is one group, and only members of different groups are compared further, so that a large group of near copies
takes work in proportion to its size.  For that, only shingles listed by several groups still matter:

* Large sets (heavy) meet in a single shingle, whose list of documents is scanned.
* Small sets (light) can meet in a pair of shingles instead, of which each lists all that begin with such a shingle.

The size that divides them is the one with the least work, summed over the corpus: pairs listed by the light sets and
lists scanned by the heavy ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardfolio.llm.common import FEW_ROWS, documents, drop_kept, starts, text_blocks, texts_of
from cardfolio.session import cut_lineage, session_settings

#: Shingles are told apart by 48 bits: two of the thousands in a pair of documents agree by chance once in 10^8 pairs.
HASH_BITS = 48
#: Listing a pair of shingles, which is stored and shuffled, takes about the time of passing so many documents of a list.
PAIR_COST = 100


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    for _ in range(2):
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingle_keys(texts: pa.Array, words_each: int) -> np.ndarray:
    """Every text's different shingles, as hash and number of the text in 64 bits, in ascending order.

    A text with fewer words has one shingle of them all, and one without words none.  Takes up to 65,536 texts.
    """
    lower = pc.ascii_lower(pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), "\t", " "))
    words = pc.ascii_split_whitespace(lower)
    flat, offsets = words.flatten(), words.offsets.to_numpy()
    coded, real = flat.dictionary_encode(), pc.binary_length(flat).to_numpy() > 0
    offsets = starts(real)[offsets - offsets[0]]
    hashed = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    row = hashed[coded.indices.to_numpy()[real]]
    n_words = np.diff(offsets)
    n = np.where(n_words > 0, np.maximum(n_words - words_each + 1, 1), 0)
    text = np.repeat(np.arange(len(n)), n)
    at = np.arange(n.sum()) + np.repeat(offsets[:-1] - starts(n)[:-1], n)
    h = np.zeros(len(at), np.uint64)
    for k in range(words_each):
        inside = at + k < offsets[1:][text]
        h = mix(h + np.uint64(k + 1)) ^ np.where(inside, row[np.minimum(at + k, max(len(row) - 1, 0))], np.uint64(0))
    return np.unique(mix(h) >> np.uint64(64 - HASH_BITS) << np.uint64(16) | text.astype(np.uint64))


def count_shingles(docs: DataFrame, words_each: int) -> DataFrame:
    """``doc_id`` and ``n_shingles`` of each row."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            text = (shingle_keys(batch.column("text"), words_each) & np.uint64(0xFFFF)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.bincount(text, minlength=batch.num_rows))],
                ["doc_id", "n_shingles"])

    return docs.mapInArrow(count, "doc_id bigint, n_shingles bigint")


def shared_shingles(docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Documents that may link: ``doc_id``, ``n`` (all shingles) and ``shared``, those also in others, rarest first.

    Shingles travel packed, in as many ranges of hashes as there are shuffle partitions.  Documents whose shared
    shingles are too few for any link are left out.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = -(-(1 << HASH_BITS) // ranges)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drop_kept()
        for batch in text_blocks(batches):
            keys = shingle_keys(batch.column("text"), words_each)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            text, h = (keys & np.uint64(0xFFFF)).astype(np.int64), keys >> np.uint64(16)
            n = np.bincount(text, minlength=len(ids))
            cuts = np.searchsorted(h, np.arange(ranges + 1, dtype=np.uint64) * np.uint64(width))
            rows = []
            for part, (a, b) in enumerate(zip(cuts.tolist(), cuts[1:].tolist())):
                if b > a:
                    used, place = np.unique(text[a:b], return_inverse=True)
                    columns = ((h[a:b], np.uint32), (h[a:b] >> np.uint64(32), np.uint16), (place, np.uint16),
                               (ids[used], np.int64), (n[used], np.int32))
                    rows.append((part, *(values.astype(kind).tobytes() for values, kind in columns)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int32(), *[pa.binary()] * 5])],
                    ["part", "low", "high", "place", "ids", "sizes"])

    def meet(frame: pd.DataFrame) -> pd.DataFrame:
        h, ids, sizes = [], [], []
        for row in frame.itertuples():
            place = np.frombuffer(row.place, np.uint16)
            h.append(np.frombuffer(row.high, np.uint16).astype(np.int64) << 32 | np.frombuffer(row.low, np.uint32))
            ids.append(np.frombuffer(row.ids, np.int64)[place])
            sizes.append(np.frombuffer(row.sizes, np.int32)[place])
        h, ids, sizes = map(np.concatenate, (h, ids, sizes))
        order = np.argsort(h, kind="stable")
        begins = np.flatnonzero(np.append(True, np.diff(h[order]) != 0))
        often = np.repeat(counts := np.diff(np.append(begins, len(h))), counts)
        order, often = order[often > 1], often[often > 1]
        return pd.DataFrame({"doc_id": ids[order], "n": sizes[order], "often": often.astype(np.int32), "h": h[order]})

    dealt = docs.mapInArrow(deal, "part int, low binary, high binary, place binary, ids binary, sizes binary")
    met = dealt.groupBy("part").applyInPandas(meet, "doc_id bigint, n int, often int, h bigint")
    # The rarity stands in the upper bits, so that the numbers sort by it; equal shingles have equal numbers.
    ranked = F.shiftleft(F.least("often", F.lit((1 << 15) - 1)).cast("bigint"), HASH_BITS).bitwiseOR(F.col("h"))
    listed = met.groupBy("doc_id", "n").agg(F.sort_array(F.collect_list(ranked)).alias("shared"))
    return listed.filter(F.size("shared") * 100 >= F.col("n") * percent)


def least_common(percent: int) -> Column:
    """A set of ``n`` shingles must share this many with any that it links to."""
    return F.ceil(F.col("n") * percent / 100).cast("int")


def listed_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``sig``, ``doc_id``, ``n``, ``rare`` and ``at``: sets that link list a shingle in common.

    ``at`` is the shingle's place in the order of all shingles of the set, of which the ``rare`` first ones stand in no
    other document.
    """
    sets = sets.withColumn("rare", F.col("n") - F.size("shared"))
    first = F.slice("shared", 1, F.greatest(F.col("n") - least_common(percent) + 1 - F.col("rare"), F.lit(0)))
    listed = sets.select("doc_id", "n", "rare", F.posexplode(first).alias("i", "sig"))
    return listed.select("sig", "doc_id", "n", "rare", (F.col("rare") + F.col("i")).alias("at"))


def lists_of_several_groups(signed: DataFrame) -> DataFrame:
    """Rows whose ``sig`` stands in more than one group ``g``, with ``m``, the number of rows that have it."""
    lists = signed.groupBy("sig").agg(F.min("g").alias("low"), F.max("g").alias("high"), F.count(F.lit(1)).alias("m"))
    return cut_lineage(signed.join(lists.filter("low < high").select("sig", "m"), "sig"))


def signatures(listed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Listed shingles of several groups, with pairs of shingles in their place where light sets meet."""
    needed = least_common(percent)
    pairs_each = F.least(F.col("n") - needed + 2, F.col("n")) - F.col("at") - 1
    stats = listed.groupBy("n").agg(F.sum(pairs_each).alias("pairs"), F.sum("m").alias("lists"))
    by_size = sorted((r.n, float(r.pairs * PAIR_COST), float(r.lists)) for r in stats.collect())  # one row per set size
    costs = {0: sum(lists for _, _, lists in by_size)}
    for n, pairs, lists in by_size:
        costs[n] = costs[max(costs)] + pairs - lists
    light = min(costs, key=lambda n: (costs[n], n))
    if not light:
        return listed

    # A set of one shingle has no pairs; sets that may link to a heavy one, or by one shingle, list single shingles too.
    is_light = (F.col("n") <= light) & (F.col("n") > 1)
    singles = listed.filter(~is_light | (F.col("n") * 100 >= light * percent) | (needed < 2))
    places = listed.filter(is_light).groupBy("doc_id", "g").agg(F.collect_list(F.col("at")).alias("places"))
    rare = F.col("n") - F.size("shared")
    begin = F.slice("shared", F.lit(1), F.col("n") - needed + 2 - rare)
    two = F.flatten(F.transform("places", lambda at: F.transform(
        F.slice(begin, at - rare + 2, F.size("shared")),
        lambda b: F.struct(F.xxhash64(F.get("shared", at - rare), b).alias("sig"), at.alias("at")))))
    paired = sets.join(places, "doc_id").select("doc_id", "n", "g", F.explode(two).alias("s"))
    paired = lists_of_several_groups(paired.select("s.sig", "doc_id", "n", "s.at", "g"))
    return singles.unionByName(paired)


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of documents whose sets link."""
    left, right = (sets.select(F.col("doc_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("shared").alias(f"s_{x}"))
                   for x in "ab")
    both = F.size(F.array_intersect("s_a", "s_b"))
    return (pairs.join(left, "a").join(right, "b")
            .filter(both * 100 >= (F.col("n_a") + F.col("n_b") - both) * percent).select("a", "b"))


def groups_of(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``component_id``, the smallest id that links reach, for all documents with a link.

    Every document points to the smallest one known beside it, first among those above it, then among those below, until
    nothing changes; the number of rounds grows with the logarithm of the longest chain.
    """
    def lowest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))

    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a > b").distinct())
    while True:
        both = edges.union(edges.select("b", "a").toDF("a", "b"))
        large = both.join(lowest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = cut_lineage(large.filter("a > b").distinct())
        small = large.join(lowest(large), "a")
        small = small.select("b", "low").toDF("a", "b").union(small.select("a", "low").toDF("a", "b"))
        small = cut_lineage(small.filter("a > b").distinct())
        # Stars: every document has one row, and none points to a document that points further.
        done = small.exceptAll(edges).isEmpty() and edges.exceptAll(small).isEmpty()
        edges = small
        if done:
            break
    return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id")).union(
        edges.select(F.col("b").alias("doc_id"), F.col("b").alias("component_id")).distinct())


def similar_groups(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id`` and ``component_id`` of every document that links to another one.

    A shingle has ``words_each`` words.  Ids must be unique; rows with a null id or without words link to nothing.
    """
    docs = texts_of(docs).filter("doc_id is not null")
    with session_settings(docs.sparkSession, FEW_ROWS):
        sets = cut_lineage(shared_shingles(docs, words_each, percent))
    # Equal sets, of which all shingles are shared, are compared as one.
    same = F.when(F.size("shared") == F.col("n"), F.xxhash64("shared")).otherwise(F.col("doc_id"))
    keyed = sets.select("doc_id", "n", (F.size("shared") == F.col("n")).alias("all"), same.alias("key"))
    heads = keyed.groupBy("n", "all", "key").agg(F.min("doc_id").alias("head"))
    copies = cut_lineage(keyed.join(heads, ["n", "all", "key"]).select("doc_id", "head"))
    sets = cut_lineage(sets.join(copies.filter("doc_id = head").select("doc_id"), "doc_id"))
    listed = cut_lineage(listed_shingles(sets, percent))
    # First the members of each list with its least unusual document.
    center = listed.groupBy("sig").agg(F.min(F.struct("rare", "doc_id")).alias("c"), F.count(F.lit(1)).alias("m"))
    star = (listed.join(center.filter("m > 1"), "sig").select(F.col("doc_id").alias("a"), F.col("c.doc_id").alias("b"))
            .filter("a <> b").distinct())
    links = cut_lineage(linked(star, sets, percent))
    grouped = listed.join(groups_of(links), "doc_id", "left").select(
        "sig", "doc_id", "n", "at", F.coalesce("component_id", "doc_id").alias("g"))
    signed = signatures(lists_of_several_groups(grouped), sets, percent)
    x, y = signed.alias("x"), signed.alias("y")
    # The shingles from the first common one on must suffice for a link.
    enough = F.least(F.expr("x.n - x.at"), F.expr("y.n - y.at")) * (100 + percent) >= F.expr("x.n + y.n") * percent
    rest = (x.join(y, (F.col("x.sig") == F.col("y.sig")) & (F.col("x.doc_id") < F.col("y.doc_id"))
                   & (F.col("x.g") != F.col("y.g")) & enough)
            .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct())
    links = links.union(linked(rest, sets, percent))
    return groups_of(links.union(copies.filter("doc_id <> head").toDF("a", "b")))


def document_groups(spark: SparkSession, folder: str, words_each: int = 4, percent: int = 85) -> DataFrame:
    """Every document's number of shingles and the smallest id among all that links lead to from it."""
    docs = documents(spark, folder)
    grouped = count_shingles(docs, words_each).join(similar_groups(docs, words_each, percent), "doc_id", "left")
    return grouped.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
