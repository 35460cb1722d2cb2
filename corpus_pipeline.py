"""Prepare a document corpus for training: filter, deduplicate, decontaminate and encode it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, decontaminate, quality, repeats, simhash
from quarry.llm.byte_alphabet import vocabulary_path
from quarry.session import materialize
from quarry.sources.tables import read_table


def packed(docs: DataFrame) -> DataFrame:
    """Each input row as one struct ``row``, so that no stage touches its columns, beside its ``text``."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text")


def with_key(docs: DataFrame) -> DataFrame:
    """:func:`packed` rows with a ``key`` that tells apart documents which share an id or have none.

    Keys sort by id, NULL last.
    """
    return packed(docs).withColumn("key", F.struct(F.col("row.doc_id").isNull().alias("no_id"), "row.doc_id", F.xxhash64("text")))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, NULL and empty texts among them."""
    described = quality.describe(packed(docs).withColumn("lang", F.col("row.lang"))).drop("text")
    described = materialize(described, "described")  # read twice: for the references and for the verdict
    return quality.judge_quality(described, quality.language_references(described)).where("kept").select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and one of repeated rows.

    Texts without words, NULL too, form one group.
    """
    keyed = with_key(docs)
    groups = simhash.near_duplicate_groups(keyed, id_col="key")
    first = groups.where(F.col("key") == F.col("component_id")).select("key")
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur more than once; a character that a cut splits goes too.

    ``text`` and ``n_chars`` change, a NULL text becomes empty, and no row goes.
    """
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row")
    cleaned = repeats.remove_repeats(docs.select(others, "text"))
    kept = F.col("kept").cast("string")
    text = F.coalesce(F.try_validate_utf8(kept), F.replace(F.make_valid_utf8(kept), F.lit("\ufffd"), F.lit("")))
    changed = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return cleaned.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; NULL and empty texts stay."""
    keyed = with_key(docs)
    found = decontaminate.find_benchmark_items(keyed, read_table(spark, data_dir, "benchmark"), id_col="key")
    return keyed.join(found.select("key"), "key", "left_anti").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of what is left."""
    return bpe.encode_texts(docs, vocabulary_path(), bpe.frequent_words(docs))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
