"""Training corpus from raw documents: language, near duplicates, secrets, mix of sources, sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitlens.llm import language
from splitlens.llm.mixing import mix_sources, repeat_copies, word_count
from splitlens.llm.packing import pack_documents
from splitlens.llm.secret_scan import mask_secrets
from splitlens.llm.shingle_join import near_duplicates
from splitlens.sources.scratch import write_once


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with text; those without any letter go. `lang` becomes the one found.

    If no document has a `lang` to learn from, all keep their own.
    """
    model = language.fit_languages(docs)
    docs = docs.where(F.col("text").rlike(r"\p{L}"))
    if not model.families:
        return docs
    found = language.identify_languages(docs.select(F.struct(*docs.columns).alias("row"), "text"), model)
    return found.select(*[(F.col("lang_pred") if c == "lang" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest doc_id; repeated rows go.

    Rows without a doc_id can't be told apart and stay.
    """
    gone = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    named = docs.where("doc_id is not null").join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionAll(docs.where("doc_id is null"))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret; `n_chars` counts the new text."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice."""
    return repeat_copies(mix_sources(docs, word_count("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents with their token ids and places in sequences of 2048 tokens."""
    return pack_documents(docs, 2048)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secrets", hide_secrets),
    ("mix", mix_by_source),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over `documents`; what a stage returns is written as Parquet and read by the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = write_once(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
