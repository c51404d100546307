"""Ids of whole texts under a byte-level BPE file of the tokenizers library.

A byte-level tokenizer always starts a new pre-token at a space that a visible
character follows, so a text can be cut there without changing its ids. Words
repeat, so the library encodes each distinct word once and its ids are reused.
"""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache

ID_BYTES = 4  # ids are little-endian unsigned 32-bit integers

# A space that white space or the end of the text follows: not a place to cut.
_WIDE_SPACE = re.compile(r" (?:\s|\Z)")
_CUT = re.compile(r" (?=\S)")
_LINE_END = re.compile(r"\S\n\S")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabulary of a byte-level tokenizer.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    letters from code point 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {byte: chr(byte if byte in printable else next(others)) for byte in range(256)}


class _Ids(dict):
    """Ids of recent words, as bytes; a new word is encoded on first use.

    `lead` is put before each word, so that words can be looked up without their
    space. Once `most` words are held they become the older half, from which those
    used again return; the rest is forgotten when the newer half is full again.
    """

    LETTERS = _byte_letters()
    MARKS = frozenset(".,;:!?")
    LONGEST_KEPT = 64

    def __init__(self, tokenizer, lead: str, most: int, first: _Ids | None = None):
        super().__init__()
        self.first = self if first is None else first  # for words that no space leads
        self.tokenizer, self.model, self.lead, self.most = tokenizer, tokenizer.model, lead, most
        self.older: dict[str, bytes] = {}
        self.marks = {
            m: _packed([t.id for t in self.model.tokenize(m.translate(self.LETTERS))]) for m in (*self.MARKS, "\n")
        }

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            if word.isalpha():  # one pre-token
                letters = (self.lead + word).encode().decode("latin-1").translate(self.LETTERS)
                ids = _packed([t.id for t in self.model.tokenize(letters)])
            elif word[-1:] in self.MARKS and word[:-1].isalpha():  # two pre-tokens
                ids = self[word[:-1]] + self.marks[word[-1]]
            elif word.count("\n") == 1 and _LINE_END.search(word):  # two words, a line end between them
                before, _, after = word.partition("\n")
                return self[before] + self.marks["\n"] + self.first[after]
            else:
                ids = _packed(self.tokenizer.encode(self.lead + word, add_special_tokens=False).ids)
        if len(word) <= self.LONGEST_KEPT:
            self[word] = ids
        return ids

    def age(self) -> None:
        if len(self) > self.most:
            self.older = dict(self)
            self.clear()


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Encodes texts word by word, remembering a bounded number of distinct words."""

    def __init__(self, path: str, max_words: int = 1_000_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split, added = spec.get("pre_tokenizer") or {}, spec.get("added_tokens") or []
        if (
            split.get("type") != "ByteLevel"
            or split.get("add_prefix_space")
            or not split.get("use_regex", True)
            or spec.get("normalizer")
            or any(t["content"].rstrip(".,;:!?").isalpha() or " " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)
        ):
            raise ValueError(f"{path}: only plain byte-level tokenizers can be applied word by word")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.first = _Ids(self.tokenizer, "", max_words // 20)
        self.later = _Ids(self.tokenizer, " ", max_words // 2, self.first)

    def encode(self, text: str | None) -> bytes:
        """The text's ids, ID_BYTES each; a missing text counts as empty."""
        if not text:
            return b""
        self.first.age()
        self.later.age()
        words = _CUT.split(text) if _WIDE_SPACE.search(text) else text.split(" ")
        if not words[0]:  # the text starts with a space, which belongs to its first word
            return b"".join(map(self.later.__getitem__, words[1:]))
        return self.first[words[0]] + b"".join(map(self.later.__getitem__, words[1:]))


@lru_cache(maxsize=1)
def word_encoder(path: str, max_words: int = 1_000_000) -> WordEncoder:
    """The process's encoder for a file, kept between the tasks of a Python worker.

    A million remembered words take about 160 MB of each worker.
    """
    return WordEncoder(path, max_words)
