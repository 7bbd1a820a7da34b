"""Encoding, decoding and alignment against the libraries' own results on whole texts."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from splitlens.llm import jobs
from splitlens.llm.cut_encoding import CutEncoder, decode_texts, decoder, encode_texts
from splitlens.llm.token_alignment import Fragment, align_tokens, aligner, byte_ranges, compose, default_models, with_usage
from splitlens.sources.scratch import write_once
from tests.llm.tables import by_id, documents, empty, needs_tokenizer

pytestmark = needs_tokenizer
LETTERS = "aB \n\t'sé̈Σ▁<>日本\x1c\x85　\xa0 12½.,!_-\x00😀"
STRINGS = ["<|endoftext|>", "<s>", "'ll", "  ", "<0x41>"]


def odd_texts(n: int) -> list[str]:
    """Made-up texts of letters that tokenizers treat in different ways."""
    r = random.Random(3)
    return ["".join(r.choice(LETTERS) if r.random() < 0.9 else r.choice(STRINGS) for _ in range(r.randrange(40))) for _ in range(n)]


def word_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cut_texts_encode_as_whole_ones(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        definition = file.read()
    whole, cut = Tokenizer.from_str(definition), CutEncoder(definition)
    for text in [*odd_texts(3000), "x" * 5000, "ab" * 5000 + "\n"]:
        assert np.frombuffer(cut.encode(text), np.int32).tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_words_are_cut_where_no_token_reaches():
    cut = CutEncoder(open(word_vocabulary(), encoding="utf-8").read())
    fragments = cut.fragments("qzqxhello")
    assert "".join(fragments) == "qzqxhello" and len(fragments) > 1 and all((x[-1], y[0]) not in cut.inside for x, y in zip(fragments, fragments[1:]))


def test_texts_are_joined_without_python_lists():
    """Slices of a batch and empty lists; a vocabulary without a decoder of its own has its tokens joined by blanks."""
    definition = open(word_vocabulary(), encoding="utf-8").read()
    library, texts = Tokenizer.from_str(definition), ["one", "", *odd_texts(50), ""]
    ids = [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]
    found = decoder(definition)(pa.array([[1, 2], *ids, [3]], pa.list_(pa.int32())).slice(1, len(ids)))
    assert isinstance(found, pa.Array) and found.to_pylist() == [library.decode(x, skip_special_tokens=False) for x in ids]


def test_encoded_documents_match_the_library(spark, odd):
    library = Tokenizer.from_file(word_vocabulary())
    docs = jobs.table(spark, odd, "documents").collect()
    ids = [x.ids for x in library.encode_batch([d.text or "" for d in docs], add_special_tokens=False)]
    wanted = Counter(
        (d.doc_id, len(x), sha(" ".join(map(str, x))), sha(library.decode(x, skip_special_tokens=False))) for d, x in zip(docs, ids)
    )
    assert Counter(map(tuple, jobs.encode_documents(spark, odd).collect())) == wanted


def test_encoding_odd_rows(spark):
    docs = documents(spark, [(1, None), (None, "a b"), (2, ""), (2, "")]).withColumnRenamed("lang", "ids")
    rows = decode_texts(encode_texts(docs, word_vocabulary()), word_vocabulary()).collect()
    assert sorted((r.doc_id or 0, len(r.ids), r.decoded) for r in rows) == [(0, 2, "a</w> b</w>"), (1, 0, ""), (2, 0, ""), (2, 0, "")]
    assert encode_texts(empty(spark), word_vocabulary()).count() == 0


def byte_values() -> dict[str, int]:
    """The byte that each letter of byte-level vocabularies stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Plain:
    """Alignment of whole texts, token by token."""

    def __init__(self):
        path, model = default_models()
        self.a, self.b = Tokenizer.from_file(path), SentencePieceProcessor(model_file=model)
        self.a.encode_special_tokens = True
        self.value = byte_values()

    def tokens(self, text: str) -> tuple[list, list]:
        a = self.a.encode(" " + text, add_special_tokens=False)
        b = [(i, self.b.id_to_piece(i)) for i in self.b.encode(text)]
        return [(i, bytes(self.value[c] for c in x)) for i, x in zip(a.ids, a.tokens)], [
            (i, bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode()) for i, x in b
        ]

    def groups(self, text: str | None) -> list[tuple[list, list]]:
        if not text:
            return []
        sides = self.tokens(text)
        if any(b"".join(x for _, x in side) != (" " + text).encode() for side in sides):
            return []
        ends = [list(accumulate(len(x) for _, x in side)) for side in sides]
        found, last = [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            following = [own.index(end, at) + 1 for own, at in zip(ends, last)]
            found.append(tuple([i for i, _ in side[a:b]] for side, a, b in zip(sides, last, following)))
            last = following
        return found


def spell(groups) -> str:
    return ";".join("|".join(",".join(map(str, x)) for x in group) for group in groups)


def test_ranges_compose_to_the_whole_alignment():
    plain, (path, model) = Plain(), default_models()
    own = aligner(open(path, encoding="utf-8").read(), open(model, "rb").read())
    for text in odd_texts(1500):
        groups = plain.groups(text)
        assert own.usable(text) == bool(groups)
        for size in (3, 17, 10**6) if groups else ():
            parts = [own.align_range(*x).fragment for x in byte_ranges(text, size)]
            whole = reduce(compose, parts)
            by_halves = compose(reduce(compose, parts[: len(parts) // 2], Fragment()), reduce(compose, parts[len(parts) // 2 :]))
            head = "|".join(whole.head) if any(whole.head) else ""
            assert ";".join(filter(None, [head, whole.closed])) == spell(groups) and not any(whole.tail) and whole == by_halves


def check(spark, docs, **options):
    plain, links = Plain(), Counter()
    rows = [(d.doc_id, plain.groups(d.text)) for d in docs.select("doc_id", "text").collect()]
    for _, groups in rows:
        links.update((a[-1], b[-1]) for a, b in groups)
    most = defaultdict(int)
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    wanted = Counter()
    for doc_id, groups in rows:
        own = [(links[a[-1], b[-1]], most[b[-1]]) for a, b in groups]
        tokens = [sum(len(g[side]) for g in groups) for side in (0, 1)]
        wanted[(doc_id, *tokens, len(groups), sum(n == m for n, m in own), sum(n for n, _ in own), spell(groups))] += 1
    found = with_usage(write_once(align_tokens(docs, **options), "aligned"))
    columns = ["doc_id", "n_a", "n_b", "n_links", "n_best", "count_sum", "groups"]
    assert Counter(map(tuple, found.select(columns).collect())) == wanted


def test_alignment_of_all_documents(spark, odd):
    check(spark, jobs.table(spark, odd, "documents"), range_bytes=5000)


def test_alignment_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "a▁b"), (None, "one two " * 300), (4, "x" * 3000), (4, "x" * 3000), (5, "▁" * 900), (6, "one")]
    check(spark, documents(spark, rows).withColumnRenamed("lang", "row").withColumnRenamed("source", "place"), range_bytes=64)
    assert align_tokens(empty(spark)).count() == 0


def test_alignment_digests(spark, odd):
    rows = by_id(jobs.align_documents(spark, odd))
    groups = by_id(align_tokens(jobs.table(spark, odd, "documents").dropDuplicates(["doc_id"])))
    assert all(r.groups_sha256 == (sha(groups[i].groups) if groups[i].groups else "") for i, r in rows.items())
