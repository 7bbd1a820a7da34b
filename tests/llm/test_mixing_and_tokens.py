import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from splitlens.llm import jobs
from splitlens.llm.mixing import mix_sources, repeat_copies, word_count
from splitlens.llm.packing import best_two_fit, pack_documents, pack_pieces
from splitlens.llm.token_files import pack_segment, read_token_files, unpack_segment, with_starts, write_token_files
from splitlens.llm.tokens import default_tokenizer, encode_whole, encoder, read_tokenizer
from splitlens.sources.scratch import scratch_path
from tests.llm.tables import by_id, documents, empty, needs_tokenizer


def shares(sizes: dict, weights=(3, 1, 2), share=1.5, most=2.0) -> dict:
    """Targets by repeated resharing, as one would do it by hand."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    total, capped = share * sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in capped]
        rest = total - sum(capped.values())
        target = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if target[s] > most * sizes[s]]
        if not over:
            return target | capped
        capped |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mix_takes_every_source_near_its_target(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = jobs.mix_documents(spark, data).collect()
    docs = jobs.table(spark, data, "documents").select("doc_id", "text", "source").collect()
    size = Counter((d.doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", d.text or ""))) for d in docs)
    assert size == Counter((r.doc_id, r.size) for r in rows)
    source, sizes, taken = {d.doc_id: d.source for d in docs}, defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        assert r.taken <= 2 * r.size
    wanted = shares(sizes)
    longest = max(r.size for r in rows)
    for r in rows:
        assert r.target == pytest.approx(wanted[source[r.doc_id]]) and r.source_size == sizes[source[r.doc_id]]
    for s in sizes:
        assert abs(taken[s] - wanted[s]) <= longest
    assert sorted(rows, key=str) == sorted(jobs.mix_documents(spark, data).collect(), key=str)


def test_mix_of_odd_rows(spark):
    docs = documents(spark, [(1, "a b", None), (1, "a b", None), (2, None, "x"), (3, "", "x"), (None, "c", "y")])
    docs = docs.withColumn("size", F.lit("mine")).withColumn("copies", F.lit(7))
    mixed = mix_sources(docs, word_count())
    assert mixed.count() == 5 and repeat_copies(mixed).columns == docs.columns
    assert {r.copies for r in mixed.where("source_size = 0").collect()} == {0}
    assert mix_sources(empty(spark), word_count()).count() == 0


def test_best_two_fit_fills_sequences():
    lengths = np.random.default_rng(1).integers(1, 700, 3000)
    bins, offsets = best_two_fit(lengths, 1000)
    for b in range(bins.max() + 1):
        own = np.flatnonzero(bins == b)
        own = own[np.argsort(offsets[own])]
        assert (offsets[own] == np.concatenate([[0], np.cumsum(lengths[own])[:-1]])).all() and lengths[own].sum() <= 1000
    assert bins.max() + 1 <= math.ceil(lengths.sum() / 1000) + 3


@needs_tokenizer
def test_words_encode_as_whole_texts():
    definition = read_tokenizer(None)
    encode = encoder(definition)
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(definition)
    for text in ["", "It's 12½ o'clock_ now  \n\n  x", "Größe\xa0é²", "日本語 text", "a" * 5000, "\x1c \x85<|endoftext|>", "é …"]:
        assert encode(text) == encode_whole(whole, text)
    assert default_tokenizer().endswith(".json")


@needs_tokenizer
def test_packed_pieces_cover_all_documents(spark, odd):
    docs = jobs.table(spark, odd, "documents")
    rows = jobs.pack_token_sequences(spark, odd).collect()
    encode, pieces, sequences = encoder(read_tokenizer(None)), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for d in docs.dropDuplicates(["doc_id"]).collect():
        ids = encode(d.text) + bytes(4)
        for r in pieces[d.doc_id]:
            assert r.length == 2048 or r.piece == 0
            assert r.ids_crc32 == zlib.crc32(ids[4 * r.start : 4 * (r.start + r.length)])
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048
    assert sum(r.length for r in rows) > 0.97 * 2048 * len(sequences)
    assert pack_documents(empty(spark)).count() == 0


@needs_tokenizer
def test_packed_ids_belong_to_their_pieces(spark):
    """Repeated rows, and ids longer than a sequence."""
    docs = documents(spark, [(1, "a b " * 9), (1, "a b " * 9), (None, "x"), (2, None), (3, "one two " * 40)])
    packed = pack_documents(docs, 32).collect()
    places = [(r.sequence_id, r.offset + i) for r in packed for i in range(r.length)]
    assert len(places) == len(set(places)) and len([r for r in packed if r.doc_id == 1 and r.piece == 0]) == 2
    for r in packed:
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 and r.offset + r.length <= 32


def test_segments_give_back_their_ids():
    ids = [np.arange(n, dtype="<u4").tobytes() for n in (0, 3, 70_000, 1)]
    segment = pack_segment([None, -5, 7, 7], ids, 99)
    found = list(unpack_segment(segment[16:] + b"\n"))
    assert found == [(None, 99, ids[0]), (-5, 99, ids[1]), (7, 102, ids[2]), (7, 70_102, ids[3])]


@needs_tokenizer
def test_token_files_return_every_document_in_order(spark, odd):
    rows = sorted(jobs.write_document_tokens(spark, odd).collect(), key=lambda r: r.start)
    encode, start = encoder(read_tokenizer(None)), 0
    docs = jobs.table(spark, odd, "documents").collect()
    assert [r.doc_id for r in rows] == sorted(d.doc_id for d in docs)
    crc = defaultdict(set)
    for d in docs:
        crc[d.doc_id].add(zlib.crc32(encode(d.text) + bytes(4)))
    for r in rows:
        assert r.start == start and r.ids_crc32 in crc[r.doc_id]
        start += r.n_tokens


@needs_tokenizer
def test_token_files_of_odd_rows(spark):
    for docs, n in ((documents(spark, [(2, "b"), (None, "a"), (2, None), (1, "")]), 4), (empty(spark), 0)):
        path = scratch_path(spark, "tokens")
        write_token_files(docs, path)
        rows = with_starts(read_token_files(spark, path)).collect()
        assert len(rows) == n and sorted(r.start for r in rows) == [0, 2, 3, 5][:n]


def test_thousands_of_pieces_share_sequences(spark):
    pieces = spark.range(8000).selectExpr("id doc_id", "0 piece", "1L length")
    assert pack_pieces(pieces, 8000).select("sequence_id").distinct().count() == 1
