"""Near-duplicate documents: a Jaccard join on word n-grams through MinHash bands."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.llm.batches import small_batches, small_transfers
from splitlens.llm.links import count_links, shared, with_components
from splitlens.sources.scratch import write_once

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
ROWS = 4
BASE = 0x9E3779B97F4A7C15


def band_count(similarity: float, rows: int, recall: float) -> int:
    """Bands of `rows` hashes with which a pair of just this similarity meets with probability `recall`."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


@lru_cache(maxsize=4)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, modulo 2^64."""
    steps = [np.full(size, x, np.uint64) for x in (BASE, pow(BASE, -1, 1 << 64))]
    for x in steps:
        x[0] = 1
    return np.multiply.accumulate(steps[0]), np.multiply.accumulate(steps[1])


@lru_cache(maxsize=8)
def random_words(seed: int, size: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 64, size, np.uint64, endpoint=False)


def n_grams(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of `words` lower-case words.

    Words are what white space divides. A shorter text is one n-gram as a whole; a text without words
    has none. All hashes come from one running sum over the text's bytes.
    """
    line = " ".join((text or "").lower().split()).encode("utf-8", "surrogatepass")
    if not line:
        return np.empty(0, np.uint64)
    data = np.frombuffer(line, np.uint8)
    power, inverse = powers(1 << max(16, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(random_words(1, 256)[data] * power[: len(data)], out=sums[1:])
    spaces = np.flatnonzero(data == 32)
    starts, ends = np.concatenate([[0], spaces + 1]), np.concatenate([spaces, [len(data)]])
    last = max(1, len(starts) - words + 1)
    starts, ends = starts[:last], ends[min(words, len(ends)) - 1 :]
    return np.unique(mix((sums[ends] - sums[starts]) * inverse[starts]))


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def band_keys(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key per band from the smallest values of `bands` x `rows` hash functions."""
    factors = random_words(2, bands * rows)[:, None] | np.uint64(1)
    lowest = np.full(bands * rows, np.iinfo(np.uint64).max)
    for at in range(0, len(grams), 4096):
        np.minimum(lowest, (factors * grams[None, at : at + 4096] + random_words(3, bands * rows)[:, None]).min(axis=1), out=lowest)
    weighted = mix(lowest.reshape(bands, rows)) * (random_words(4, rows) | np.uint64(1))
    return mix(weighted.sum(axis=1, dtype=np.uint64) + random_words(5, bands)).view(np.int64)


def similar_sets(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of sets have a Jaccard similarity of at least `similarity`."""
    sizes = np.array([len(x) for x in sets], np.float64)
    common = shared(np.concatenate(sets), np.repeat(np.arange(len(sets), dtype=np.int32), sizes.astype(int)), len(sets))
    return common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-9


def near_duplicates(
    docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY, recall: float = RECALL, rows: int = ROWS
) -> DataFrame:
    """For each `doc_id`: `class_id`, `n_links`, `component_id` and `kept`.

    Documents with the same set of word n-grams are a class, named by its smallest doc_id. `n_links`
    counts the other documents whose sets have a Jaccard similarity of at least `similarity`, the rest
    of the class included. `component_id` is the smallest doc_id reachable over links; that document
    is `kept`.

    Only classes meet: each document's signature is hashed in bands, and classes that share a band are
    compared on their full sets, read again from the texts of just these documents. A pair at the
    threshold meets with probability `recall`, more similar ones more surely.

    Null and wordless texts link with nothing. Rows that share a doc_id are one document, with the
    text that has most n-grams; rows without a doc_id are left out.
    """
    bands = band_count(similarity, rows, recall)

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, digests, keys = [], [], []
            for text in batch["text"].to_pylist():
                grams = n_grams(text, words)
                sizes.append(len(grams))
                digests.append(blake2b(grams.tobytes(), digest_size=16).digest())
                keys.append(band_keys(grams, bands, rows) if len(grams) else None)
            columns = [batch["doc_id"], batch["text_hash"], pa.array(sizes), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(keys, pa.list_(pa.int64()))], names)

    names = ["doc_id", "text_hash", "n", "digest", "keys"]
    texts = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    signed = texts.mapInArrow(signatures, "doc_id long, text_hash long, n long, digest binary, keys array<long>")
    signed = signed.groupBy("doc_id").agg(F.max(F.struct("n", "digest", "text_hash", "keys")).alias("own"))
    with small_transfers(docs.sparkSession):
        signed = write_once(signed.select("doc_id", "own.*"), "signatures")

    classes = write_once(
        signed.where("n > 0").groupBy("digest").agg(
            F.min("doc_id").alias("id"),
            F.count("*").alias("copies"),
            F.min_by("text_hash", "doc_id").alias("text_hash"),
            F.min_by("keys", "doc_id").alias("keys"),
        ),
        "classes",
    )

    def sets(ids: DataFrame) -> DataFrame:
        def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                found = [n_grams(x, words).view(np.int64) for x in batch["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.list_(pa.int64()))], ["id", "payload"])

        wanted = classes.join(ids, "id").select(F.col("id").alias("doc_id"), "text_hash")
        own = texts.join(wanted, ["doc_id", "text_hash"]).dropDuplicates(["doc_id", "text_hash"])
        return own.select(F.col("doc_id").alias("id"), "text").mapInArrow(grams, "id long, payload array<long>")

    found = count_links(classes.select("id", "copies", "keys"), sets, partial(similar_sets, similarity=similarity), bands)
    with small_transfers(docs.sparkSession):
        linked = with_components(classes.select("id", "copies", "digest"), found)
    own = F.col("doc_id")
    return signed.join(linked.withColumnRenamed("digest", "class"), (F.col("digest") == F.col("class")) & (F.col("n") > 0), "left").select(
        "doc_id",
        F.coalesce("id", own).alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("component", own).alias("component_id"),
        (F.coalesce("component", own) == own).alias("kept"),
    )
