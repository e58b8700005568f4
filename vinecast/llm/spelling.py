"""Group spelling variants: words one letter apart, and the frequent form behind each rare one.

Letters are reduced to a few symbols. Each word's reduced form and everything one
edit away from it is looked up among the reduced forms of all words by an equi-join;
two words one edit apart always meet there, whichever letters differ. The words
themselves then decide. Forms that no word has are sorted out by a bitmap of fixed
size before the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinecast.llm.scratch import Scratch

MIN_CHARS = 7
MIN_COUNT = 2
#: A word's form is a near word that is at least this many times as frequent.
RATIO = 10
#: More symbols mean more reduced forms for each word and fewer chance meetings; this many words an average form balances them.
CROWD = 24
FILTER_BITS = 27
WORDS_AT_ONCE = 4096
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Base of the reduced forms' 64-bit hash, and its inverse.
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)


def word_runs(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, word): each run of at least ``min_chars`` Latin letters of the texts, with A-Z lower-cased."""
    text = F.translate(F.col("text").cast("string"), _UPPER, _UPPER.lower())
    runs = F.regexp_extract_all(text, F.lit("[a-zÀ-ÿ]{%d,}" % min_chars), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("word"))


def letter_symbols(words: DataFrame, symbols: int) -> dict[str, int]:
    """A symbol from 1 for each letter, dealt so that all symbols are about equally frequent."""
    counts = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count().collect()
    load, dealt = [0] * symbols, {}
    for letter, count in sorted(counts, key=lambda r: (-r["count"], r.letter)):
        dealt[letter] = load.index(min(load)) + 1
        load[dealt[letter] - 1] += count
    return dealt


class ReducedForms:
    """64-bit hashes of words over the reduced alphabet, and of everything one edit away."""

    def __init__(self, letters: dict[str, int], symbols: int):
        self.symbols = symbols
        self.table = np.zeros(max(map(ord, letters), default=0) + 1, np.uint64)
        self.table[[ord(c) for c in letters]] = list(letters.values())

    def _groups(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Positions, symbols, powers of the base, and hashes of all beginnings, for the words of each length."""
        lengths = np.array([len(w) for w in words])
        for length in np.unique(lengths).tolist():
            at = np.flatnonzero(lengths == length)
            letters = np.frombuffer("".join(words[i] for i in at).encode("utf-32-le"), "<u4").reshape(len(at), length)
            signs = self.table[letters]
            powers = np.array([pow(_BASE, i, 1 << 64) for i in range(length + 1)], np.uint64)
            begun = np.zeros((len(at), length + 1), np.uint64)
            np.cumsum(signs * powers[:-1], axis=1, out=begun[:, 1:])
            yield at, signs, powers, begun

    def own(self, words: list[str]) -> np.ndarray:
        out = np.zeros(len(words), np.uint64)
        for at, _, _, begun in self._groups(words):
            out[at] = begun[:, -1]
        return out

    def near(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(positions of words, hashes): each word's own reduced form and all others one edit away, each once."""
        for at, signs, powers, begun in self._groups(words):
            whole = begun[:, -1:]
            yield at, whole[:, 0]
            # A deletion or insertion within a run of one symbol gives the same form at each place; the first counts.
            first = np.hstack([np.ones((len(at), 1), bool), signs[:, 1:] != signs[:, :-1]])
            row, place = np.nonzero(first)
            yield at[row], (begun[:, :-1] + (whole - begun[:, 1:]) * np.uint64(_BACK))[row, place]
            for symbol in range(1, self.symbols + 1):
                sign = np.uint64(symbol)
                row, place = np.nonzero(signs != sign)
                yield at[row], (whole + (sign - signs) * powers[:-1])[row, place]
                row, place = np.nonzero(np.hstack([np.ones((len(at), 1), bool), signs != sign]))
                yield at[row], (begun + sign * powers + (whole - begun) * np.uint64(_BASE))[row, place]


def _slot(codes: np.ndarray) -> np.ndarray:
    """Each hash's place in the bitmap."""
    return (codes ^ codes >> np.uint64(32)) * np.uint64(_BASE) >> np.uint64(64 - FILTER_BITS)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for all pairs of ``words`` (word, n; distinct) that differ by one letter
    inserted, deleted or replaced, each pair from both sides."""
    spark, scratch = words.sparkSession, Scratch(words.sparkSession)
    symbols = max(3, round((words.count() / CROWD) ** (1 / (MIN_CHARS - 1))))
    forms = ReducedForms(letter_symbols(words, symbols), symbols)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = forms.own(batch["word"].to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own.view(np.int64)), pa.array(_slot(own).astype(np.int64))],
                                             ["word", "n", "code", "slot"])

    coded = scratch.keep(words.select("word", "n").mapInArrow(code, "word string, n bigint, code bigint, slot bigint"))
    bits = F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 AS int))")).alias("bits")
    set_bits = coded.groupBy(F.expr("slot div 64").alias("at")).agg(bits).toArrow()
    bitmap = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    bitmap[set_bits["at"].to_numpy()] = set_bits["bits"].to_numpy().view(np.uint64)
    shared = spark.sparkContext.broadcast(bitmap)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for some in (batch.slice(i, WORDS_AT_ONCE) for i in range(0, batch.num_rows, WORDS_AT_ONCE)):
                for at, codes in forms.near(some["word"].to_pylist()):
                    slots = _slot(codes)
                    held = (known[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)
                    rows = some.take(pa.array(at[held]))
                    yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(codes[held].view(np.int64))], ["other", "other_n", "code"])

    around = coded.select("word", "n").mapInArrow(spread, "other string, other_n bigint, code bigint")
    met = around.join(coded.select("word", "n", "code"), "code")
    return met.where(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n")


def final_forms(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """(word, root): where following ``forms`` (word, form) ends. Each round doubles the steps taken."""
    roots = scratch.keep(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        after = scratch.keep(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                       F.col("further").isNotNull().alias("moved")))
        if after.where("moved").isEmpty():
            return roots
        scratch.drop(roots)
        roots = after.select("word", "root")


def spelling_variants(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """Each distinct word of ``words`` with the more frequent word that it is likely a variant of.

    Takes one row per occurrence, in ``word``; other columns are ignored. Words shorter
    than ``min_chars`` or met less than ``min_count`` times are left out, as are nulls.
    Returns ``word``; ``form``, its most frequent near word (of several, the first in
    code-point order) if that is at least ``ratio`` times as frequent, else null;
    ``root``, where following forms ends, the word itself if it has none; ``n``, its
    occurrences; ``n_near``, how many words are one letter away; and ``form_n``.
    """
    scratch = Scratch(words.sparkSession)
    counted = words.where(F.char_length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    counted = scratch.keep(counted)
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best")
    near = scratch.keep(near_words(counted).groupBy("word", "n").agg(F.count("*").alias("n_near"), best))
    has_form = -F.col("best.rank") >= ratio * F.col("n")
    near = near.select("word", "n_near", F.when(has_form, F.col("best.other")).alias("form"), F.when(has_form, -F.col("best.rank")).alias("form_n"))
    roots = final_forms(near.where("form IS NOT NULL"), scratch)
    return counted.join(near.join(roots, "word", "left"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
