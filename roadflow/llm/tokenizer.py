"""Byte-level BPE encoding of whole texts, word by word, equal to the tokenizers library.

Words repeat, so a worker keeps the ids of the words it has met (up to a bound)
and merges only new ones. Texts of Latin letters and ASCII are split by a quicker pattern than others. Only a text
with a character that Unicode had not assigned when Python's tables were made goes to the library itself: whether it is a letter
depends on the library's own tables.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import regex

LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ÿ"
#: The byte-level split into words, and the same for texts made of the characters in PLAIN.
ALL_WORDS = regex.compile(r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WORDS = re.compile(rf" ?[{LETTERS}]+| ?[0-9]+|'(?:[stmd]|re|ve|ll)| ?[^\s0-9{LETTERS}]+|\s+(?!\S)|\s+")
PLAIN = bytes(c for c in range(256) if c in b"\t\n\r" or 32 <= c < 127 or re.fullmatch(f"[{LETTERS}]", chr(c)))


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The content of a tokenizer's JSON file; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}


class WordMemo(dict):
    """The ids of the words met so far, as bytes; a word is merged when it is first looked up."""

    def __init__(self, merge: Callable[[str], list[int]], special_ids: dict[str, bytes]):
        self.merge, self.special_ids = merge, special_ids

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.special_ids.get(word) or array("I", self.merge(word)).tobytes()
        return ids


class WordEncoder:
    """Encodes texts to little-endian 32-bit ids.

    ``known`` may look up a list of words in a lexicon, giving each word's ids as
    bytes or None. ``memo_words`` bounds the words kept in memory.
    """

    def __init__(self, spec: str, known=None, memo_words: int = 300_000):
        import tiktoken

        parsed = json.loads(spec)
        vocab = parsed["model"]["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in parsed["model"]["merges"])
        merged = [vocab["".join(m)] for m in pairs]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids must follow its merge order")
        of = byte_of_char()
        special = {t["content"] for t in parsed["added_tokens"]}
        self.bytes_of = {i: bytes(of[c] for c in t) for t, i in vocab.items() if t not in special}
        self.bytes_of |= {t["id"]: t["content"].encode() for t in parsed["added_tokens"]}
        self.special = re.compile(f"({'|'.join(map(re.escape, special))})") if special else re.compile("((?!))")
        self.special_ids = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in parsed["added_tokens"]}
        self.assigned: set[str] = set()
        ranks = {self.bytes_of[i]: i for t, i in vocab.items() if t not in special}
        self.merge = tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.spec = spec
        self.known, self.memo_words, self.memo = known, memo_words, WordMemo(self.merge.encode_ordinary, self.special_ids)

    @cached_property
    def library(self):
        """The library's own tokenizer, loaded once a text needs it."""
        from tokenizers import Tokenizer

        library = Tokenizer.from_str(self.spec)
        library.no_truncation()
        library.no_padding()
        return library

    def words(self, text: str) -> list[str] | None:
        """The text's words, special tokens among them, or None if it holds an unassigned character."""
        try:
            pattern = ALL_WORDS if text.encode("latin-1").translate(None, PLAIN) else WORDS
        except UnicodeEncodeError:
            pattern, new = ALL_WORDS, set(text) - self.assigned
            if any(unicodedata.category(c) == "Cn" for c in new):
                return None
            self.assigned |= new
        if not self.special.search(text):
            return pattern.findall(text)
        parts = self.special.split(text)  # every second one is a special token
        return [word for i, part in enumerate(parts) for word in ([part] if i % 2 else pattern.findall(part))]

    def learn(self, new: list[str]) -> None:
        """Keep the ids of new words: from the lexicon where it has them, else merged."""
        for word, ids in zip(new, self.known(new) if self.known else [None] * len(new)):
            if ids is None or word in self.special_ids:
                self.memo[word]  # merged by looking it up
            else:
                self.memo[word] = ids

    def encode_all(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text (null: empty); a lexicon is asked for the new words of many texts at a time."""
        for at in range(0, len(texts), 256):
            part = [t or "" for t in texts[at : at + 256]]
            split = [self.words(t) for t in part]
            if len(self.memo) > self.memo_words:
                self.memo.clear()
            if self.known:
                self.learn(list(set().union(*filter(None, split)) - self.memo.keys()))
            for text, words in zip(part, split):
                if words is None:
                    yield np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
                else:
                    yield b"".join(map(self.memo.__getitem__, words))


@lru_cache(maxsize=2)
def worker_encoder(spec: str, known=None, memo_words: int = 300_000) -> WordEncoder:
    """One encoder for all tasks of a worker process. Tasks clear its words when they end, so that later stages have the memory."""
    return WordEncoder(spec, known, memo_words)
