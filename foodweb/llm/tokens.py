"""Exact token ids at speed: texts are cut where a tokenizer always cuts, and each distinct piece is encoded once.

A single space or line feed between two characters that are not white space always starts a new word for the
tokenizers used here, so encoding the pieces one by one gives the ids of the whole text. Natural text repeats
its words, so most pieces are found in the cache that a Python worker keeps between batches and tasks.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from foodweb.llm.worker_memory import kept_alone

_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")
#: About what a cache may take, and what a piece takes there beside its characters and ids.
CACHE_BYTES = 320_000_000
PIECE_BYTES = 200
#: Characters of text that are encoded together, unless one text alone is longer.
GROUP_CHARS = 500_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_file(spark: SparkSession, path: str) -> Broadcast:
    """The bytes of a small vocabulary file, sent to each executor once; its size doesn't depend on the corpus."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def piece_keys(text: str) -> list[str]:
    """Cut a text into pieces. `piece_text` turns a key back into the characters of its piece.

    Most pieces start with a space, which their key leaves out; the key of any other piece starts with a
    space or a line feed.
    """
    if not text:
        return []
    if " ".join(text.split()) == text.replace("\n", " "):  # one space or line feed between words, and nothing else
        keys = text.replace("\n", " \n").split(" ")
        keys[0] = " " + keys[0]
        return keys
    first, *rest = _CUT.split(text)
    return [" " + first, *(piece[1:] if piece[0] == " " else piece for piece in rest)]


def piece_text(key: str) -> str:
    return key[1:] if key[0] == " " else key if key[0] == "\n" else " " + key


class PieceCache:
    """Values of pieces, worked out together for those that are new.

    Pieces are kept in two halves. When the newer one is full, the older one is dropped, but for pieces that were used since.
    """

    def __init__(self, work_out: Callable[[list[str]], Iterable]):
        self.work_out = work_out
        self.newer: dict[str, object] = {}
        self.older: dict[str, object] = {}
        self.size = 0

    def values(self, keyed: list[list[str]]) -> Callable[[str], object]:
        """A lookup that holds a value for every key of `keyed`."""
        wanted = set().union(*keyed)
        new = wanted.difference(self.newer)
        if self.size > CACHE_BYTES / 2:
            self.newer, self.older, self.size, new = {}, self.newer, 0, wanted
        self.size += PIECE_BYTES * len(new) + 5 * sum(map(len, new))
        if used := [key for key in new if key in self.older]:
            self.newer.update(zip(used, map(self.older.__getitem__, used), strict=True))
            new = new.difference(used)
        if new:
            new = list(new)
            self.newer.update(zip(new, self.work_out([piece_text(key) for key in new]), strict=True))
        return self.newer.__getitem__


@lru_cache(maxsize=4)
def load_tokenizer(model: bytes):
    """A tokenizer from the bytes of its JSON file; the strings of special tokens in a text are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode("utf-8"))
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PlainWords:
    """Words of Latin letters after a space, for which only the merges of the tokenizer's model are needed.

    All other steps turn such a word into one string, letter by letter. That is read off the tokenizer once. Where it
    doesn't hold, no word counts as plain. A mark such as a comma may follow the word; its ids don't depend on the word.
    """

    _MARKS = ".,;:!?)"

    _LETTERS = "".join(map(chr, [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x130), *range(0x131, 0x180)]))

    def __init__(self, tokenizer):
        def one_string(text: str) -> str | None:
            found = tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text)
            return found[0][0] if len(found) == 1 else None

        self.model = tokenizer.model
        after_a, alone = one_string(" aa"), one_string(" a")
        self.lead = alone[:-1] if alone and after_a == alone + alone[-1] else None
        letters = {letter: one_string(" a" + letter) for letter in self._LETTERS} if self.lead is not None else {}
        self.letters = {ord(letter): found[len(alone):] for letter, found in letters.items() if found and found.startswith(alone)}
        usable = "".join(map(chr, self.letters))
        if not usable or one_string(" " + usable) != self.lead + usable.translate(self.letters):
            usable = ""
        self.marks = {"": b""}
        for mark in self._MARKS if usable else "":
            ids = tokenizer.encode(" a" + mark, add_special_tokens=False).ids
            if one_string(mark) and ids[:-1] == self._merged("a"):
                self.marks[mark] = _packed(ids[-1:])
        self.match = re.compile(f" ([{usable}]+)([{re.escape(''.join(self.marks))}]?)").fullmatch if usable else lambda piece: None

    def _merged(self, word: str) -> list[int]:
        return [token.id for token in self.model.tokenize(self.lead + word.translate(self.letters))]

    def ids(self, piece: str, known: Callable[[str], bytes | None]) -> bytes | None:
        """The ids of a plain piece; None for any other. `known` may have those of the word alone."""
        if not (found := self.match(piece)):
            return None
        word, mark = found.groups()
        return (mark and known(word) or _packed(self._merged(word))) + self.marks[mark]


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


@kept_alone
def _id_cache(model: bytes) -> PieceCache:
    tokenizer = load_tokenizer(model)
    plain = PlainWords(tokenizer)

    def work_out(pieces: list[str]) -> Iterator[bytes]:
        for at in range(0, len(pieces), 20_000):
            found = [plain.ids(piece, cache.newer.get) for piece in pieces[at:at + 20_000]]
            others = tokenizer.encode_batch_fast([piece for piece, ids in zip(pieces[at:], found) if ids is None], add_special_tokens=False)
            rest = iter(others)
            yield from (_packed(next(rest).ids) if ids is None else ids for ids in found)

    cache = PieceCache(work_out)
    return cache


def grouped_by_size(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Lists of texts of about GROUP_CHARS characters each; a null text counts as empty."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode_texts(model: bytes, texts: Iterable[str | None]) -> Iterator[bytes]:
    """The ids of each text as little-endian unsigned 32-bit integers, without special tokens."""
    cache = _id_cache(model)
    for group in grouped_by_size(texts):
        keyed = [piece_keys(text) for text in group]
        value = cache.values(keyed)
        for keys in keyed:
            yield b"".join(map(value, keys))
