"""Document fingerprints by one-permutation MinHash, in Spark expressions alone.

Every shingle of five words is hashed once.  The upper bits of the hash choose one of the bins, and each bin keeps its
smallest hash.  An empty bin borrows the value of another bin, which it looks for in an order of its own, the same for
every document (optimal densification).  The fingerprint holds the low byte of each bin; two unequal shingles share that
byte once in 256 times, which :func:`likeness` corrects for.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardfolio.llm.common import documents

WORDS_PER_SHINGLE = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
#: Bins that an empty bin asks first; after these it takes the nearest of all filled bins by a hash of both numbers.
PROBES = 8


def _bin(h: Column) -> Column:
    return F.shiftright(h, 64 - BIN_BITS).cast("int") + BINS // 2


def _numbers(values: list[int], kind: str = "int") -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def _probe(seed: int) -> Column:
    """For each bin another one, drawn once for all documents."""
    drawn = random.Random(seed)
    return _numbers([drawn.randrange(BINS) for _ in range(BINS)])


def add_fingerprint(docs: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``, the low bytes of all bins of column ``text`` as an array; without words the array is empty.

    A text of fewer than five words counts as one shingle.  Steps are columns of their own, so that none is computed
    again for each element of the next.
    """
    words, hashes, lowest, filled = (f"_{out}_{x}" for x in ("words", "hashes", "lowest", "filled"))
    last = F.greatest(F.size(words) - WORDS_PER_SHINGLE, F.lit(0))
    blanks = " \t\n\x0b\x0c\r"
    bare = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(blanks))
    hashed = F.transform(F.split(bare, f"[{blanks}]+"), lambda w: F.xxhash64(w))
    docs = docs.withColumn(words, F.when(bare != "", hashed))
    docs = docs.withColumn(hashes, F.sort_array(F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
        *[F.get(F.col(words), i + k) for k in range(WORDS_PER_SHINGLE)]))))
    docs = docs.withColumn(lowest, F.filter(hashes, lambda h, i: F.coalesce(
        F.shiftright(h.bitwiseXOR(F.get(F.col(hashes), i - 1)), 64 - BIN_BITS) != 0, F.lit(True))))
    # The lowest hashes lie in the order of their bins: null fills the gaps between them.
    bins = F.transform(lowest, lambda h, i: F.concat(F.array_repeat(F.lit(None).cast("bigint"), _bin(h) - F.when(
        i > 0, _bin(F.get(F.col(lowest), i - 1))).otherwise(-1) - 1), F.array(h)))
    docs = docs.withColumn(filled, F.flatten(bins))

    def value(b: Column) -> Column:
        asked = [F.get(F.col(filled), F.get(_probe(k), b)) for k in range(PROBES)]
        far = F.transform(lowest, lambda h: F.struct(F.xxhash64(b, _bin(h)).alias("far"), h.alias("h")))
        return F.coalesce(F.get(F.col(filled), b), *asked, F.array_min(far)["h"]).bitwiseAND(255).cast("smallint")

    values = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), value)
    return docs.withColumn(out, F.when(F.col(words).isNotNull(), values).otherwise(F.array().cast("array<smallint>"))) \
        .drop(words, hashes, lowest, filled)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as two hexadecimal digits per bin."""
    digits = F.split(F.lit(",".join(f"{b:02x}" for b in range(256))), ",")
    return F.array_join(F.transform(fingerprint, lambda b: F.get(digits, b.cast("int"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprints' shingles, 0 to 1; two without words are alike."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda x: x)) / F.lit(float(BINS))
    chance = 1 / 256
    return (F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double"))
            .otherwise(F.greatest(F.lit(0.0), (same - chance) / (1 - chance))))


def with_next_document(docs: DataFrame, buckets: int) -> DataFrame:
    """Rows of ``doc_id`` and ``text`` in ``buckets`` ranges of ids, each range followed by the first row of the next.

    Adds ``bucket`` and ``borrowed``, true for the rows that a range has from the next one.  After the last range comes
    the first.  Within a bucket, ordered by ``borrowed`` and ``doc_id``, every own row is thus followed by the next
    document of the table.
    """
    shares = [k / buckets for k in range(1, buckets)]
    cuts = docs.approxQuantile("doc_id", shares, 0.25 / buckets) if shares else []

    def bucket_of(lows: list[int]) -> Column:
        """Number of ``lows`` up to the id, by halving."""
        steps = _numbers([1 << k for k in range(len(lows).bit_length() - 1, -1, -1)])
        bounds = _numbers(lows, "bigint")
        return F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(
            F.get(bounds, at + step - 1) <= F.col("doc_id"), step).otherwise(0)) if lows else F.lit(0)

    rough = sorted({int(c) for c in cuts})
    found = docs.groupBy(bucket_of(rough).alias("b")).agg(F.min("doc_id").alias("low")).collect()  # one row per bucket
    lows = sorted(r.low for r in found if r.low is not None)
    own = F.greatest(bucket_of(lows) - 1, F.lit(0))
    docs = docs.withColumn("bucket", own)
    if not lows:
        return docs.withColumn("borrowed", F.lit(False))
    is_first = F.coalesce(F.get(_numbers(lows, "bigint"), F.col("bucket")) == F.col("doc_id"), F.lit(False))
    places = F.when(is_first, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    return docs.select("doc_id", "text", "bucket", F.explode(places).alias("borrowed")).withColumn(
        "bucket", F.when(F.col("borrowed"), F.pmod(F.col("bucket") - 1, F.lit(len(lows)))).otherwise(F.col("bucket")))


def edited_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint each document and the same text with its last quarter replaced by the next document's beginning.

    Gives both fingerprints, and how alike the document is to its edited text and to the next document.
    """
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = with_next_document(documents(spark, folder), buckets)
    order = Window.partitionBy("bucket").orderBy("borrowed", "doc_id", "text")
    docs = docs.withColumn("next_text", F.lead("text").over(order))
    docs = add_fingerprint(docs, "text", "own").withColumn("next", F.lead("own").over(order)).filter("not borrowed")
    docs = docs.withColumn("n_chars", F.char_length("text").cast("bigint")).withColumn("edited_text", F.expr(
        "concat(substring(text, 1, int(n_chars - n_chars div 4)), substring(next_text, 1, int(n_chars div 4)))"))
    docs = add_fingerprint(docs, "edited_text", "edited")
    return docs.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
                       as_text(F.col("own")).alias("fingerprint"), as_text(F.col("edited")).alias("edited_fingerprint"),
                       likeness(F.col("own"), F.col("edited")).alias("near_edited"),
                       likeness(F.col("own"), F.col("next")).alias("near_next"))
