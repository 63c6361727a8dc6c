"""From raw documents to packed training sequences, one stage after another.

Each stage takes what the one before it kept.  All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardfolio.llm import exact_dedup, line_quality, packing, personal_data, shingle_join
from cardfolio.llm.common import tokenizer_file, unused_name
from cardfolio.session import cut_lineage, scratch_dir, work_dir
from cardfolio.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the line classifier, fitted on the labels table, takes for bad."""
    field = line_quality.fit_on_labels(docs, read_table(spark, sf_dir, "labels"))
    score = unused_name(docs, "line_quality")
    return line_quality.score_documents(docs, field, score).filter(F.col(score) >= line_quality.THRESHOLD).drop(score)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text, blanks aside, keep the longest, and of those the first.

    Of rows that repeat an id with the same text, one stays, again the longest.
    """
    state = work_dir(spark, "text-state")
    with scratch_dir(spark, "landed-texts") as landed:
        docs.select("doc_id", "text").write.parquet(landed)
        exact_dedup.update_text_state(spark, landed, state)
    exact_dedup.compare_in_full(docs)
    return exact_dedup.keep_one_of_each(docs, exact_dedup.read_text_state(spark, state))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest id.

    Rows with different texts that share an id are documents of their own, known by a hash of id and text.
    """
    key, repeats = unused_name(docs, "row_key"), unused_name(docs, "id_repeats")
    shared = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id", F.lit(True).alias(repeats))
    own_key = F.when(F.col(repeats), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id"))
    keyed = docs.join(shared, "doc_id", "left").withColumn(key, own_key) if not shared.isEmpty() else (
        docs.withColumn(key, F.col("doc_id")))
    groups = shingle_join.similar_groups(keyed.select(F.col(key).alias("doc_id"), "text"))
    others = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias(key))
    return keyed.join(others, key, "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place."""
    return personal_data.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token ids with their places in sequences of 2048 tokens."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return packing.pack_documents(docs, file.read())


STAGES = [
    ("quality classifier", keep_good),
    ("exact deduplication", keep_one_copy),
    ("near-copy join", keep_one_of_similar),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
