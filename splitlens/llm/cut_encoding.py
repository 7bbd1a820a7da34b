"""Encoding and decoding of texts by byte-pair vocabularies, cut where no token can reach across.

A merge needs a token that holds both bytes where its parts meet. So a pair of neighbouring bytes that
occurs inside no token of the vocabulary marks a certain cut: what lies on both sides is encoded on its
own, and the ids are put together. Where blanks occur in no token, texts fall into words that way, which
repeat and are encoded once.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import BPE

from splitlens.llm.batches import small_batches
from splitlens.llm.tokens import PLAIN, read_tokenizer

CACHED_WORDS = 400_000
LONGEST_CACHED = 40
#: How byte-level vocabularies write a space and a line break.
BLANKS = "ĠĊ"
#: The letters that they write for the other bytes: printable ones stand for themselves.
SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in SHOWN)}
#: Words as vocabularies of lower-case words split them, for the characters of PLAIN.
WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")


def plain_words(text: str) -> list[str]:
    """Words of a text of PLAIN characters in the vocabulary's letters for bytes; ASCII stands for itself."""
    words = WORDS.findall(text.lower())
    return words if text.isascii() else [x.encode().decode("latin-1").translate(LETTERS) for x in words]


class CutEncoder(dict):
    """Ids of words as 32-bit integers; filled on demand. One is kept per Python worker."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        model = json.loads(definition)["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix"):
            raise ValueError("the tokenizer must be a byte-pair vocabulary without prefixes within words")
        suffix = model.get("end_of_word_suffix") or ""
        self.normalizer, self.splitter, self.last = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer, self.tokenizer.model
        self.inner = BPE(vocab=model["vocab"], merges=[tuple(x) for x in model["merges"]]) if suffix else self.last
        tokens = [x.removesuffix(suffix) for x in model["vocab"]]
        #: Neighbours that some token holds; all others are certain cuts.
        self.inside = {pair for x in tokens for pair in pairwise(x)}
        self.added = {x.content: i for i, x in self.tokenizer.get_added_tokens_decoder().items()}
        self.marks = re.compile(f"({'|'.join(map(re.escape, self.added))})") if self.added else None
        #: Whether texts of PLAIN characters alone can be split without the library.
        probes = [f"{x}B{x}1{x}'s{x}{x} {x}" for x in map(chr, range(0x2100)) if PLAIN.fullmatch(x)]
        self.splits_plainly = all(plain_words(x) == self.split_words(x) for x in probes)
        #: Whether blanks are certain cuts that leave no ids of their own.
        self.by_words = not (
            any(x in pair for pair in self.inside for x in BLANKS)
            or any(x in mark for mark in self.added for x in " \n")
            or self.encode_part("a \n b") != self.encode_part("a") + self.encode_part("b")
        )

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text. Null and empty texts have none."""
        if not text:
            return b""
        if not self.by_words:
            return self.encode_part(text)
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def __missing__(self, word: str) -> bytes:
        ids = self.encode_part(word)
        if len(word) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode_part(self, text: str) -> bytes:
        """Ids of a text between certain cuts; strings of added tokens in it are those tokens."""
        ids: list[int] = []
        for part in self.marks.split(text) if self.marks else [text]:
            if part in self.added:
                ids.append(self.added[part])
            elif part:
                for word in plain_words(part) if self.splits_plainly and PLAIN.fullmatch(part) else self.split_words(part):
                    *inner, last = self.fragments(word)
                    for fragment in inner:
                        ids += [x.id for x in self.inner.tokenize(fragment)]
                    ids += [x.id for x in self.last.tokenize(last)]
        return array("i", ids).tobytes()

    def split_words(self, text: str) -> list[str]:
        """Words of a text in the vocabulary's letters for bytes."""
        return [x for x, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text) if self.normalizer else text)]

    def fragments(self, word: str) -> list[str]:
        """A word cut at all certain cuts."""
        if self.inside.issuperset(pairwise(word)):
            return [word]
        cuts = [i for i, pair in enumerate(pairwise(word), 1) if pair not in self.inside]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)], strict=True)]


@lru_cache(maxsize=1)
def encoder(definition: str) -> CutEncoder:
    return CutEncoder(definition)


@lru_cache(maxsize=1)
def decoder(definition: str) -> Callable[[pa.ListArray], pa.Array]:
    """A function from lists of ids to their texts, special tokens included."""
    tokenizer = Tokenizer.from_str(definition)
    if tokenizer.decoder:
        return lambda ids: pa.array([tokenizer.decode(x, skip_special_tokens=False) for x in ids.to_pylist()], pa.string())
    by_id = {i: x for x, i in tokenizer.get_vocab(with_added_tokens=True).items()}
    tokens = pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.string())

    def join(ids: pa.ListArray) -> pa.Array:
        starts = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(pa.ListArray.from_arrays(starts, tokens.take(ids.flatten())), " ")

    return join


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """`doc_id` and the token `ids` of each whole `text`, an empty list if it is null or empty.

    `tokenizer` is the path of a tokenizers file with a byte-pair vocabulary. The ids are those that the
    library gives without special tokens, truncation or padding. Repeated rows are encoded each.
    """
    definition = read_tokenizer(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(definition).encode
        for batch in small_batches(batches):
            ids = [ids_of(x) for x in batch["text"].to_pylist()]
            ends = np.cumsum([0, *[len(x) // 4 for x in ids]], dtype=np.int32)
            flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends), flat)], ["doc_id", "ids"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {doc_id}, ids array<int>")


def decode_texts(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Adds `decoded`, the text that the library makes of `ids`, to what `encode_texts` returns."""
    definition = read_tokenizer(tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts_of = decoder(definition)
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, texts_of(batch["ids"])], [*batch.schema.names, "decoded"])

    doc_id = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {doc_id}, ids array<int>, decoded string")
