"""Find benchmark passages in documents by joining winnowed fingerprints.

Of all runs of ``GRAM`` words, winnowing keeps the one with the least hash in every
``SPAN - GRAM + 1`` successive runs, so a passage of ``SPAN`` words that a document
and an item share leaves the same fingerprint in both. The fingerprints of both
tables are joined, and each hit is extended to the passages around it. Items shorter
than ``SPAN`` words are looked up whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vinecast.llm.scratch import Scratch
from vinecast.llm.texts import with_text_columns

SPAN = 13
GRAM = 9
#: Passages of ``SPAN`` words that hold a given run of ``GRAM``.
AROUND = SPAN - GRAM + 1
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
PRINTS = "array<struct<key:bigint,first:bigint,size:int,runs:array<bigint>>>"
SPANS = "array<struct<first:bigint,end:bigint>>"
NEW = ("n_words", "n_hit", "hit_spans", "hit_items")
#: Words that sorted spans cover, counting overlaps once.
COVERED = """aggregate(hit_spans, struct(0L AS n, 0L AS upto), (done, s) -> struct(
    done.n + greatest(0L, s.end - greatest(s.first, done.upto)) AS n, greatest(done.upto, s.end) AS upto), done -> done.n)"""


def word_hashes(text: bytes | None) -> np.ndarray:
    """Hashes of the runs of digits, a-z and non-ASCII characters, with A-Z lower-cased."""
    words = _WORD.findall((text or b"").lower())
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(parts: Iterable[np.ndarray], seed: int) -> np.ndarray:
    """Hashes of runs from their first words, second words and so on; the largest number where a word is 0."""
    total, known = np.uint64(seed), np.True_
    for part in parts:
        total = (total ^ part) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
        known = known & (part > 0)
    return np.where(known, total, _NONE)


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the last least hash in every ``window`` neighbours; none for unknown runs."""
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    size = len(hashes) - window + 1
    least, at = hashes[:size].copy(), np.arange(size)
    for i in range(1, window):
        better = hashes[i:i + size] <= least
        least = np.where(better, hashes[i:i + size], least)
        at = np.where(better, np.arange(i, i + size), at)
    at = at[least != _NONE]
    return at[np.append(True, at[1:] != at[:-1])] if len(at) else at


def fingerprints(texts: list[np.ndarray], sizes: list[int], wanted: np.ndarray | None = None) -> pa.Array:
    """Where each text may hold passages of the given ``sizes`` in words, ``SPAN`` at most.

    A fingerprint has its ``key``, the hashes of the passages that it may belong to
    (``runs``), and the word at which the first of these begins. Only keys in the
    filter ``wanted`` are returned, if there is one.
    """
    gap, begins = np.zeros(1, np.uint64), SPAN + np.cumsum([0, *(len(t) + 1 for t in texts)])
    ids = np.concatenate([np.zeros(SPAN, np.uint64), *(part for t in texts for part in (t, gap)), np.zeros(SPAN, np.uint64)])
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros((0, AROUND), np.uint64))]
    for size in sizes:
        gram = GRAM if size == SPAN else size
        keys = run_hashes((ids[i:len(ids) - gram + 1 + i] for i in range(gram)), size)
        at = winnow(keys, AROUND if size == SPAN else 1)
        if wanted is not None:
            key = keys[at]
            at = at[wanted[key >> np.uint64(44)] >> (key >> np.uint64(38) & np.uint64(63)) & np.uint64(1) > 0]
        key, runs = keys[at], np.full((len(at), AROUND), _NONE)
        if size == SPAN:
            at = at - (AROUND - 1)
            starts = at[:, None] + np.arange(AROUND)
            runs = run_hashes((ids[starts + i] for i in range(SPAN)), 0)
        else:
            runs[:, 0] = key
        found.append((at, key, np.full(len(at), size, np.int32), runs))
    at, key, size, runs = (np.concatenate(column) for column in zip(*found))
    # A passage may begin before its text; the fingerprint itself never does.
    text = np.searchsorted(begins, at + np.where(size == SPAN, AROUND - 1, 0), "right") - 1
    order = np.argsort(text, kind="stable")
    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, runs.size + 1, AROUND, dtype=np.int32)), pa.array(runs[order].ravel().view(np.int64)))
    rows = pa.StructArray.from_arrays([pa.array(key[order].view(np.int64)), pa.array((at - begins[text])[order]), pa.array(size[order]), lists],
                                      ["key", "first", "size", "runs"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text[order], np.arange(len(texts) + 1)).astype(np.int32)), rows)


def benchmark_prints(benchmark: DataFrame) -> DataFrame:
    """(item, key, size, runs): the fingerprints of every item."""

    def start() -> Callable:
        def compute(texts: list[bytes | None]) -> list:
            words = [word_hashes(t) for t in texts]
            return [pa.concat_arrays([fingerprints([w], [min(SPAN, len(w))] if len(w) else []) for w in words])]
        return compute

    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    found = with_text_columns(items, "text", f"prints {PRINTS}", start, ["item"])
    return found.select("item", F.explode("prints").alias("p")).select("item", "p.key", "p.size", "p.runs").distinct()


def key_filter(prints: DataFrame) -> np.ndarray:
    """A bit for each value of a key's first 26 bits, set if a key has it: 8 MB, however many keys there are."""
    marks = prints.groupBy(F.shiftrightunsigned("key", 44).alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(shiftrightunsigned(key, 38) & 63 AS int)))").alias("bits")).toArrow()
    wanted = np.zeros(1 << 20, np.uint64)
    wanted[marks["at"].to_numpy()] = marks["bits"].to_numpy().view(np.uint64)
    return wanted


def with_shared_passages(documents: DataFrame, benchmark: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``documents`` with the words and benchmark items that they share.

    Adds ``n_words``; ``n_hit``, how many of them lie in a shared passage;
    ``hit_spans``, the runs of words that make up those passages, which may overlap;
    and ``hit_items``, the sorted ids of the items with one. A shared passage is
    ``SPAN`` successive words, or a whole item that has fewer. Null and wordless
    texts share nothing, repeated items count once, and an item without an id is
    named by the empty string. ``keep`` lists the columns of ``documents`` to return;
    a column with the name of a new one is replaced.

    Texts are read once, however long the benchmark is. A filter of fixed size keeps
    back most fingerprints that no item has; the join decides on the others. Words and
    passages are compared by 64-bit hashes.
    """
    kept = [c for c in (documents.columns if keep is None else keep) if c.lower() not in NEW]
    scratch = Scratch(documents.sparkSession)
    prints = scratch.keep(benchmark_prints(benchmark))
    sizes = sorted(r["size"] for r in prints.select("size").distinct().collect())
    wanted = documents.sparkSession.sparkContext.broadcast(key_filter(prints))

    def start() -> Callable:
        def compute(texts: list[bytes | None]) -> list:
            words = [word_hashes(t) for t in texts]
            return [[len(w) for w in words], fingerprints(words, sizes, wanted.value)]
        return compute

    numbered = documents.withColumn("__row", F.monotonically_increasing_id())
    read = scratch.keep(with_text_columns(numbered, "text", f"n_words bigint, __prints {PRINTS}", start, [*kept, "__row"]))
    hits = read.select("__row", F.explode("__prints").alias("p")).select("__row", "p.key", "p.first", F.col("p.runs").alias("own"))
    same = F.expr(f"filter(sequence(0, {AROUND - 1}), i -> own[i] = runs[i] AND own[i] != -1)")
    shared = (hits.join(prints, "key").withColumn("same", same).where(F.size("same") > 0)
              .groupBy("__row").agg(
                  F.array_sort(F.collect_set(F.struct((F.col("first") + F.array_min("same")).alias("first"),
                                                      (F.col("first") + F.array_max("same") + F.col("size")).alias("end")))).alias("hit_spans"),
                  F.array_sort(F.collect_set("item")).alias("hit_items")))
    # Texts without any fingerprint of the benchmark need not move to be joined.
    hit = F.size("__prints") > 0
    told = read.where(hit).join(shared, "__row", "left").unionByName(read.where(~hit), allowMissingColumns=True)
    return told.select(
        *(F.col(f"`{c}`") for c in kept), "n_words", F.coalesce("hit_spans", F.array().cast(SPANS)).alias("hit_spans"),
        F.coalesce("hit_items", F.array().cast("array<string>")).alias("hit_items")).withColumn("n_hit", F.expr(COVERED))


def contaminated(share: int = 20) -> Column:
    """Whether shared passages hold at least one in ``share`` of a document's words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, which ones, and whether that contaminates it."""
    found = with_shared_passages(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                 spark.read.parquet(f"{data_dir}/benchmark.parquet"), ["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"))
