"""Jobs over whole tables of documents, pages and embeddings; each takes the folder that holds them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitlens.llm import language, secret_scan
from splitlens.llm.batches import small_transfers
from splitlens.llm.cut_encoding import decode_texts, encode_texts
from splitlens.llm.main_text import extract_main_text
from splitlens.llm.mixing import mix_sources, word_count
from splitlens.llm.packing import pack_documents
from splitlens.llm.shingle_join import near_duplicates
from splitlens.llm.token_alignment import align_tokens, with_usage
from splitlens.llm.token_files import read_token_files, with_starts, write_token_files
from splitlens.llm.top_products import scaled_floor, top_products
from splitlens.llm.vector_links import near_duplicate_vectors, usable
from splitlens.llm.warc import mark_revisits, read_warc, write_warc
from splitlens.sources.scratch import delete_at_exit, scratch_path, write_once


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes; `taken` counts repeats."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    return mix_sources(docs, F.col("size")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, equal ones as revisits, and list the records read back."""
    pages = table(spark, data_dir, "pages").select(
        "page_id", "url", F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload")
    )
    uri = "urn:page:"
    records = mark_revisits(pages, "page_id", "payload").select(
        F.concat(F.lit(uri), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.concat(F.lit(uri), F.col("refers_to")).alias("refers_to"),
        "url",
        "payload",
        "payload_digest",
        "payload_bytes",
    )
    path = scratch_path(spark, "warc")
    write_warc(records, path)
    delete_at_exit(spark, path)
    number = {x: F.substring_index(x, ":", -1).try_cast("long") for x in ("record_id", "refers_to")}
    return read_warc(spark, path, with_payload=False).select(
        number["record_id"].alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        number["refers_to"].alias("refers_to"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return extract_main_text(table(spark, data_dir, "pages"))


def pack_token_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), 2048, tokenizer, with_ids=False)


def write_document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents to binary files and list the documents read back."""
    path = scratch_path(spark, "token-files")
    write_token_files(table(spark, data_dir, "documents"), path, tokenizer)
    delete_at_exit(spark, path)
    tokens = write_once(read_token_files(spark, path, with_ids=False).drop("ids"), "token-rows")
    return with_starts(tokens).select("doc_id", "start", "n_tokens", "ids_crc32")


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with the same label and a cosine of 0.93 or more."""
    return near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of documents whose sets of five-word runs have a Jaccard similarity of 0.8 or more."""
    return near_duplicates(table(spark, data_dir, "documents"))


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the largest inner products in whole numbers."""
    rows = table(spark, data_dir, "embeddings").where(usable("embedding"))
    return top_products(rows.select("vec_id", scaled_floor("embedding").alias("vector")), F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = table(spark, data_dir, "documents")
    held_out = language.third_of("doc_id") == 1
    model = language.fit_languages(docs.where(~held_out))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and other secrets in every document, with their places."""
    found = secret_scan.find_secrets(table(spark, data_dir, "documents"))

    def count(kind: int) -> F.Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda x: x["kind"] < len(secret_scan.BASE_RULES))
    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{rule.kind}") for i, rule in enumerate(secret_scan.BASE_RULES)],
        F.sha2(secret_scan.spans_text(base).cast("binary"), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("spans")).alias("spans"),
    )


def sha256(text: F.Column) -> F.Column:
    return F.sha2(text.cast("binary"), 256)


def encode_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids by a vocabulary of words, and the digest of what they decode to."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    decoded = decode_texts(encode_texts(table(spark, data_dir, "documents"), tokenizer), tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        sha256(F.col("decoded")).alias("decoded_sha256"),
    )
    with small_transfers(spark):
        return write_once(decoded, "encoded-documents")


def align_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual their links are."""
    with small_transfers(spark):
        aligned = align_tokens(table(spark, data_dir, "documents"))
        digest = F.when(F.col("groups") == "", "").otherwise(sha256(F.col("groups"))).alias("groups_sha256")
        aligned = write_once(aligned.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", digest, "links"), "aligned")
        return write_once(with_usage(aligned), "aligned-documents")
