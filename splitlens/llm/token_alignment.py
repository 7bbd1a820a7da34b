"""Alignment of the tokens that two vocabularies make of the same texts.

Where tokens of both sides end at the same byte, they are cut into groups. What a range of bytes knows of
them is a fragment: the tokens up to its first common end, which may have begun before; whole groups; and
tokens that are still open. Fragments compose associatively, so a long document is cut into ranges that
different tasks align, and composed as a tree.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from splitlens.llm.batches import small_batches
from splitlens.llm.cut_encoding import LETTERS
from splitlens.llm.tokens import PLAIN, WORDS, read_tokenizer

RANGE_BYTES = 1 << 16
#: Fragments that one task composes at each level of the tree.
FAN = 16
CACHED_WORDS = 300_000
LONGEST_CACHED = 40
#: A single space between other characters. No token of either side reaches over its left edge.
BETWEEN = re.compile(r"(?<=\S) (?=\S)")
SPACE = "▁"

#: Ids of tokens of both sides, as decimal numbers joined by commas.
Sides = tuple[str, str]
NONE: Sides = ("", "")


class Fragment(NamedTuple):
    """Tokens that end within a range of bytes.

    `head` holds those up to the first common end and `tail` those after the last. `closed` are the groups
    between, or None if there is no common end, and then all tokens are in `head`.
    """

    head: Sides = NONE
    closed: str | None = None
    tail: Sides = NONE


def together(left: Sides, right: Sides) -> Sides:
    return tuple(",".join(filter(None, x)) for x in zip(left, right, strict=True))


def compose(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges. Associative; `Fragment()` changes nothing."""
    if left.closed is None:
        return right._replace(head=together(left.head, right.head))
    if right.closed is None:
        return left._replace(tail=together(left.tail, right.head))
    middle = together(left.tail, right.head)
    groups = [left.closed, "|".join(middle) if any(middle) else "", right.closed]
    return Fragment(left.head, ";".join(filter(None, groups)), right.tail)


class Part(NamedTuple):
    """A fragment with its links, as 64-bit keys of pairs of ids (A high, B low), and its numbers of tokens."""

    fragment: Fragment
    links: bytes
    n_a: int
    n_b: int


class Aligner(dict):
    """Groups, links and numbers of tokens of whole words; filled on demand. One is kept per Python worker."""

    def __init__(self, definition: str, model: bytes):
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=model)
        sizes = {i: len(x) for x, i in self.a.get_vocab().items()}
        self.size_a = [sizes.get(i, 0) for i in range(max(sizes) + 1)]
        pieces = map(self.b.id_to_piece, range(self.b.vocab_size()))
        self.size_b = [1 if self.b.is_byte(i) else len(x.replace(SPACE, " ").encode()) for i, x in enumerate(pieces)]
        self.word_a = self.a.model.tokenize
        #: Whether words of PLAIN characters can be split without the library.
        probes = [f" {x}b{x}1{x}'s{x}{x}" for x in map(chr, range(33, 0x2100)) if PLAIN.fullmatch(x) and not x.isspace()]
        self.splits_plainly = all(self.split(x) == [y for y, _ in self.a.pre_tokenizer.pre_tokenize_str(x)] for x in probes)

    def split(self, text: str) -> list[str]:
        return [x.encode().decode("latin-1").translate(LETTERS) for x in WORDS.findall(text)]

    def usable(self, text: str | None) -> bool:
        """Whether both sides' tokens give back the text. Byte-level ones always do, pieces if nothing is normalised."""
        return bool(text) and SPACE not in text and self.b.normalize(text) == SPACE + text.replace(" ", SPACE)

    def __missing__(self, word: str) -> tuple[str, bytes, int, int]:
        part = self.align_word(*self.encode(word))
        if len(word) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = part
        return part

    def encode(self, word: str) -> tuple[list[int], list[int]]:
        """Ids of both sides for a word with the space before it."""
        if self.splits_plainly and PLAIN.fullmatch(word):
            return [x.id for part in self.split(" " + word) for x in self.word_a(part)], self.b.encode(word)
        return self.a.encode(" " + word, add_special_tokens=False).ids, self.b.encode(word)

    def align_word(self, a: list[int], b: list[int]) -> tuple[str, bytes, int, int]:
        """Groups, links and numbers of tokens of a whole word: most words go this way, so it is kept short."""
        size_a, size_b, groups, links = self.size_a, self.size_b, [], []
        i = j = first_a = first_b = end_a = end_b = 0
        for token in a:
            end_a += size_a[token]
            i += 1
            while end_b < end_a:
                end_b += size_b[b[j]]
                j += 1
            if end_a == end_b:
                groups.append(f"{join_ids(a[first_a:i])}|{join_ids(b[first_b:j])}" if i - first_a + j - first_b > 2 else f"{token}|{b[first_b]}")
                links.append(token << 32 | b[j - 1])
                first_a, first_b = i, j
        return ";".join(groups), array("q", links).tobytes(), i, j

    def align_edge(self, word: str, start: int, stop: float) -> Part:
        """The part of a word, with the space before it, whose tokens end after byte `start` and up to `stop`."""
        a, b, end_a, end_b = self.within(*self.encode(word), start, stop)
        groups, links = [], array("q")
        j = first_a = first_b = 0
        for i, token in enumerate(a, 1):
            end_a += self.size_a[token]
            while end_b < end_a and j < len(b):
                end_b += self.size_b[b[j]]
                j += 1
            if end_a == end_b:
                groups.append((join_ids(a[first_a:i]), join_ids(b[first_b:j])))
                links.append(token << 32 | b[j - 1])
                first_a, first_b = i, j
        rest = join_ids(a[first_a:]), join_ids(b[first_b:])
        if not groups:
            fragment = Fragment(rest)
        elif start:
            fragment = Fragment(groups[0], ";".join(map("|".join, groups[1:])), rest)
        else:
            fragment = Fragment(NONE, ";".join(map("|".join, groups)), rest)
        return Part(fragment, links.tobytes(), len(a), len(b))

    def within(self, a: list[int], b: list[int], start: int, stop: float) -> tuple[list[int], list[int], int, int]:
        """The tokens of both sides that end after `start` and up to `stop`, and where the first ones begin."""
        found, begins = [], []
        for ids, size in ((a, self.size_a), (b, self.size_b)):
            ends = list(accumulate(map(size.__getitem__, ids), initial=0))
            first, last = bisect_right(ends, start) - 1, bisect_right(ends, stop) - 1
            found.append(ids[first:last])
            begins.append(ends[first])
        return *found, *begins

    def align_range(self, text: str, start: int, stop: int | None) -> Part:
        """The part of a text whose tokens end after byte `start` and up to `stop`; only its first and last word reach beyond."""
        words = BETWEEN.split(text)
        before, after = [], []
        if stop is not None:
            last = sum(len(x.encode()) + 1 for x in words[:-1])
            if len(words) == 1:
                return self.align_edge(text, start, stop)
            after = [self.align_edge(words.pop(), 0, stop - last)]
            if start:
                before = [self.align_edge(words.pop(0), start, float("inf"))]
        whole = list(map(self.__getitem__, words))
        inner = Fragment(NONE, ";".join([x[0] for x in whole])) if whole else Fragment()
        parts = [*before, *whole, *after]
        return Part(
            reduce(compose, [*[x.fragment for x in before], inner, *[x.fragment for x in after]]),
            b"".join([x[1] for x in parts]),
            sum([x[2] for x in parts]),
            sum([x[3] for x in parts]),
        )


def join_ids(ids: list[int]) -> str:
    return str(ids[0]) if len(ids) == 1 else ",".join(map(str, ids))


@lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def byte_ranges(text: str, size: int = RANGE_BYTES) -> Iterator[tuple[str, int, int]]:
    """Ranges of a text with a space before it: the words that each touches, and where in them it starts and stops.

    Ranges have `size` bytes, also where that is within a word. Only a word that would go on for more than
    that again is taken whole.
    """
    words = BETWEEN.split(text)
    ends = list(accumulate(len(x.encode()) + 1 for x in words))
    start = first = begin = 0
    while start < ends[-1]:
        stop = min(start + size, ends[-1])
        last = bisect_left(ends, stop)
        if ends[last] - stop > size:
            stop = ends[last]
        yield " ".join(words[first : last + 1]), start - begin, stop - begin
        start = stop
        first = last + (ends[last] == stop)
        begin = ends[first - 1] if first else 0


RANGE = ["row", "doc_id", "place", "text", "start", "stop"]
COUNTS = ["n_a", "n_b", "n_links"]
FRAGMENT = ["head_a", "head_b", "closed", "tail_a", "tail_b"]


def default_models() -> tuple[str, str]:
    """Paths of a byte-level vocabulary and one of pieces in the folder that TOKENIZER_DIR names."""
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def align_tokens(docs: DataFrame, tokenizer: str | None = None, pieces: str | None = None, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """For each row's `doc_id`: the `groups` of aligned tokens, its `links`, and counts of both and of tokens.

    `tokenizer` is the path of a byte-level tokenizers file (side A), `pieces` that of a sentencepiece
    model that adds a space (side B). Strings of special tokens are plain text. `groups` lists the ids of
    each group as `a1,a2|b1`, joined by semicolons. The last tokens of a group, which end together, are
    linked; `links` holds the ids of all such pairs as 64-bit numbers, A high and B low.

    Texts that are null, empty or changed by side B's normalisation have no tokens. Repeated rows are
    aligned each.
    """
    paths = default_models()
    definition = read_tokenizer(tokenizer or paths[0])
    with open(pieces or paths[1], "rb") as file:
        model = file.read()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    longest = docs.agg(F.max(F.octet_length("text"))).first()[0] or 0
    doc_id = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usable = aligner(definition, model).usable
        for batch in small_batches(batches, 1):
            text = batch["text"][0].as_py()
            found = list(byte_ranges(text, range_bytes)) if usable(text) else [("", 0, 0)]
            texts, starts, stops = zip(*found, strict=True)
            same = pa.array([0] * len(found))
            columns = [batch["row"].take(same), batch["doc_id"].take(same), pa.array(range(len(found)), pa.int32())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts), pa.array(starts, pa.int32()), pa.array(stops, pa.int32())], RANGE)

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(definition, model)
        nothing = Part(Fragment(NONE, ""), b"", 0, 0)
        for batch in small_batches(batches):
            found = []
            for range_ in zip(*[batch[c].to_pylist() for c in ("text", "start", "stop")], strict=True):
                (head, closed, tail), links, n_a, n_b = own.align_range(*range_) if own.usable(range_[0]) else nothing
                found.append((*head, closed, *tail, links, n_a, n_b, len(links) // 8))
            columns = [pa.array(x, t) for x, t in zip(zip(*found, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], batch["place"], *columns], names)

    def join(group: pa.Table) -> pa.Table:
        rows = group.sort_by("place").to_pylist()
        whole = reduce(compose, [Fragment((x["head_a"], x["head_b"]), x["closed"], (x["tail_a"], x["tail_b"])) for x in rows])
        own = dict(zip(FRAGMENT, (*whole.head, whole.closed, *whole.tail), strict=True)) | {c: sum(x[c] for x in rows) for c in COUNTS}
        own |= {"links": b"".join(x["links"] for x in rows), "place": rows[0]["place"] // FAN}
        return pa.Table.from_pylist([rows[0] | own], schema=group.schema)

    names = ["row", "doc_id", "place", *FRAGMENT, "links", *COUNTS]
    types = [pa.string()] * len(FRAGMENT) + [pa.binary()] + [pa.int64()] * len(COUNTS)
    schema = f"row long, doc_id {doc_id}, place int, {', '.join(f'{x} string' for x in FRAGMENT)}, links binary, {', '.join(f'{x} long' for x in COUNTS)}"
    short = {"place": F.lit(0), "start": F.lit(0), "stop": F.lit(None).cast("int")}
    aligned = rows.where(size <= range_bytes).withColumns(short).select(RANGE).mapInArrow(fragments, schema)
    if longest > range_bytes:
        ranges = rows.where(size > range_bytes).mapInArrow(cut, f"row long, doc_id {doc_id}, place int, text string, start int, stop int")
        tree, left = ranges.repartition("row", "place").mapInArrow(fragments, schema), longest // range_bytes + 1
        while left > 1:
            tree = tree.groupBy("row", F.floor(F.col("place") / FAN)).applyInArrow(join, schema)
            left = -(-left // FAN)
        aligned = aligned.unionAll(tree)
    first = F.concat_ws("|", "head_a", "head_b")
    groups = F.concat_ws(";", F.when(first != "|", first), F.when(F.col("closed") != "", F.col("closed")))
    return aligned.select("doc_id", *COUNTS, groups.alias("groups"), "links")


def with_usage(aligned: DataFrame) -> DataFrame:
    """Adds `n_best` and `count_sum` in place of `links`, which is read twice; write it down before.

    A pair of ids is as frequent as links hold it in all rows. `count_sum` adds that up over a row's links,
    `n_best` counts those whose pair is the most frequent one of its B id.

    Of two tokens that end together, the shorter is an ending of the longer. So there are at most as many
    pairs as the tokens of both vocabularies have endings, however large the corpus is: about half a
    million for vocabularies of 80,000 tokens. Their counts are sent to all executors.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts = np.array([], np.int64), np.array([], np.int64)
        for batch in small_batches(batches):
            more = np.frombuffer(b"".join(batch["links"].to_pylist()), np.int64)
            links, place = np.unique(np.concatenate([links, more]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, np.ones(len(more), np.int64)]), len(links)).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"link": links, "n": counts})

    counted = aligned.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")).toPandas()
    counted = counted.sort_values("link")
    known, frequency = counted["link"].to_numpy(np.int64), counted["n"].to_numpy(np.int64)
    b_ids = known & 0xFFFFFFFF
    highest = np.zeros(b_ids.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, b_ids, frequency)
    best = frequency == highest[b_ids]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            places = [np.searchsorted(known, np.frombuffer(x, np.int64)) for x in batch["links"].to_pylist()]
            sums = [pa.array([int(of[x].sum()) for x in places], pa.int64()) for of in (best, frequency)]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], *sums], [*kept, "n_best", "count_sum"])

    kept = [c for c in aligned.columns if c != "links"]
    schema = T.StructType([*aligned.select(*kept, "links").schema[:-1], *[T.StructField(x, T.LongType()) for x in ("n_best", "count_sum")]])
    return aligned.select(*kept, "links").mapInArrow(add, schema)
