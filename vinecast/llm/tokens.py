"""Token ids of whole texts, with a per-worker cache of encoded words.

The byte-level tokenizer starts a new piece at every single space or line break,
so each word is encoded once and its ids are reused. Texts with runs of white
space, where that does not hold, are encoded in one call.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np

CACHED_WORDS = 600_000
CHARS_AT_ONCE = 500_000
#: New words that the tokenizer gets in one text; it takes longer for each word of a longer one.
WORDS_A_CALL = 100
ID = np.dtype("<u4")
_RUN = re.compile(r"\s\s|^\s|\s$")
#: A text without any of these has no run of white space, but for its ends.
_SIGNS = ["  ", "\n\n", " \n", "\n ", *(chr(c) for c in range(0x3001) if chr(c).isspace() and chr(c) not in " \n")]


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the byte-level vocabulary in the folder ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _has_runs(text: str) -> bool:
    """Whether white space starts or ends the text or stands in runs."""
    quick = any(map(text.__contains__, _SIGNS)) or text[0].isspace() or text[-1].isspace()
    return quick and bool(_RUN.search(text))


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, exactly as the tokenizer does.

    The strings of special tokens become those tokens. With ``plain`` they are
    ordinary text, so that a document cannot smuggle in an end-of-text id.
    """

    def __init__(self, path: str, cached_words: int, plain: bool = False):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.cached_words = cached_words
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        #: Special tokens part a text before its words are found, so texts with one are encoded in one call.
        self.special = [] if plain else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.line_break = self._ids("\n")
        #: A mark after a letter at a word's end is a piece of its own.
        self.marks = {mark: self._ids(mark).tobytes() for mark in ",."}
        self.words: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID)

    def _learn(self, words: list[str]) -> None:
        """Encode new words, one a line; a word is kept with the space or break before it."""
        lead, size = self.line_break.tobytes(), ID.itemsize
        groups = [words[i:i + WORDS_A_CALL] for i in range(0, len(words), WORDS_A_CALL)]
        for some in (groups[i:i + WORDS_A_CALL] for i in range(0, len(groups), WORDS_A_CALL)):
            lines = ["\n".join(w[1:] if w[0] == "\n" else f" {w}" for w in group) for group in some]
            for group, coded in zip(some, self.tokenizer.encode_batch_fast(lines, add_special_tokens=False), strict=True):
                ids, start = np.array(coded.ids, ID), 0
                raw = ids.tobytes()
                for word, end in zip(group, [*np.flatnonzero(ids == self.line_break[0]).tolist(), len(ids)], strict=True):
                    body = raw[size * start:size * end]
                    self.words[word] = lead + body if word[0] == "\n" else body
                    start = end + 1

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; none for a null or an empty one. Works on a few texts at a time."""
        some: list[str | None] = []
        size = 0
        for text in texts:
            some.append(text)
            size += len(text or "")
            if size >= CHARS_AT_ONCE:
                yield from self._encode(some)
                some, size = [], 0
        yield from self._encode(some)

    def _encode(self, texts: list[str | None]) -> list[bytes]:
        if len(self.words) > self.cached_words:
            # Frequent words were met first; the later half is mostly words that never return.
            self.words = dict(islice(self.words.items(), self.cached_words // 2))
        split = [None if not t or _has_runs(t) or any(s in t for s in self.special) else f"\n{t}".replace("\n", " \n").split(" ")[1:]
                 for t in texts]
        new = set().union(*filter(None, split)).difference(self.words)
        ended = {w: w[:-1] for w in new if w[-1] in self.marks and w[-2:-1].isalpha()}
        self._learn(list(new.difference(ended).union(ended.values()).difference(self.words)))
        self.words.update((w, self.words[stem] + self.marks[w[-1]]) for w, stem in ended.items())
        return [b"".join(map(self.words.__getitem__, words))[ID.itemsize:] if words
                else self._ids(text).tobytes() if text else b""
                for text, words in zip(texts, split, strict=True)]


@lru_cache(maxsize=1)
def text_encoder(path: str, cached_words: int = CACHED_WORDS, plain: bool = False) -> TextEncoder:
    """One encoder for each Python worker, kept between tasks."""
    return TextEncoder(path, cached_words, plain)
