"""Token ids of whole texts, with the tokenizers library and a cache of words."""

from __future__ import annotations

import os
import re
from functools import lru_cache

from tokenizers import Tokenizer

#: Texts of these characters alone are split by WORDS just as the tokenizer itself splits them.
PLAIN = re.compile("[\t-\r -~\xa0-\xb1\xb4-\xb8\xba\xbb\xbf-ɏ‐-‧€]*")
#: The split pattern of byte-level BPE, for those characters.
WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
CACHED_WORDS = 400_000
LONGEST_CACHED = 40


def default_tokenizer() -> str:
    """Path of the byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer(path: str | None) -> str:
    """The tokenizer's definition, to be sent to the executors, which need not have the file."""
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        return file.read()


class WordIds(dict):
    """Ids of words as little-endian unsigned 32-bit integers; filled by the tokenizer on demand."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        ids = encode_whole(self.tokenizer, word)
        if len(word) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


def encode_whole(tokenizer: Tokenizer, text: str) -> bytes:
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    return b"".join([i.to_bytes(4, "little") for i in ids])


@lru_cache(maxsize=1)
def encoder(definition: str):
    """A function from text to its ids' bytes. One is kept per Python worker.

    BPE merges never cross words, so a byte-level tokenizer's ids of a text are its words' ids in a
    row. Other kinds of tokenizer go to the library whole, as do texts with characters outside PLAIN
    and texts that hold the string of an added token, such as a mark for a text's end.
    """
    tokenizer = Tokenizer.from_str(definition)
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    by_words = '"pre_tokenizer":{"type":"ByteLevel","add_prefix_space":false' in re.sub(r"\s", "", definition[:20_000])
    words = WordIds(tokenizer)

    def encode(text: str | None) -> bytes:
        if not text:
            return b""
        if by_words and PLAIN.fullmatch(text) and not any(x in text for x in added):
            return b"".join(map(words.__getitem__, WORDS.findall(text)))
        return encode_whole(tokenizer, text)

    return encode
