"""Drop lines that many documents repeat, through sharded minimal perfect hashes.

The hashes of all distinct long lines are counted, and those in enough documents
go to shards. Each shard's minimal perfect hash gives its lines the places of
compact arrays: a 64-bit fingerprint, the number of documents and the last
document. The hashes of each document's lines are dealt to the shards and probe
the arrays as they stream past, so neither side is gathered or sorted by line.
A shard is copied ``COPIES`` times, and documents are dealt over the copies, so a
line that stands in very many documents is no single task's work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinecast.llm.scratch import Scratch
from vinecast.llm.texts import with_text_columns

MIN_CHARS = 40
MIN_DOCUMENTS = 5
LINES_PER_SHARD = 100_000
COPIES = 8
_BLANK = " \t\n\r\x0b\x0c"


def line_hash(line: str, min_chars: int) -> bytes | None:
    """128 bits of a line's key: stripped of ASCII white space, A-Z lower-cased. None if the key is short."""
    key = line.strip(_BLANK)
    return xxhash.xxh3_128_digest(key.encode().lower()) if len(key) >= min_chars else None


class PerfectHash:
    """Places 0 to n - 1 for n distinct numbers, in about seven bits for each.

    Each level marks the slots that a single number hashes to; the others go on to
    the next level. A number's place is the count of marks before its own: those
    before its 64-bit word are stored, those within the word are counted.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        start = 0
        while len(keys):
            size = 2 * len(keys)
            slots = self._slots(keys, len(self.levels), size)
            single = np.bincount(slots, minlength=-(-size // 64) * 64) == 1
            words = np.packbits(single, bitorder="little").view("<u8")
            before = start + np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            self.levels.append((size, words, before))
            start += int(single.sum())
            keys = keys[~single[slots]]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
        return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; any place, or -1, for keys that were not given."""
        out, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (size, words, before) in enumerate(self.levels):
            slots = self._slots(keys[left], level, size)
            word, bit = slots >> 6, (slots & 63).astype(np.uint64)
            found = (words[word] >> bit & np.uint64(1)).astype(bool)
            lower = words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            out[left[found]] = (before[word] + np.bitwise_count(lower))[found]
            left = left[~found]
        return out


class LineShard:
    """Arrays of the lines of one shard, found by their perfect hash.

    Of different lines with the same key, which are very rare, the first is hashed
    and the others stand in a list.
    """

    def __init__(self, keys: np.ndarray, prints: np.ndarray, documents: np.ndarray, last: np.ndarray):
        lines = np.stack([keys, prints, documents, last])
        first = np.unique(keys, return_index=True)[1]
        self.others = np.delete(lines, first, axis=1).T.tolist()
        keys, prints, documents, last = lines[:, first]
        self.hash = PerfectHash(keys.view(np.uint64))
        order = np.argsort(self.hash.places(keys.view(np.uint64)))
        self.prints, self.documents, self.last = prints[order], documents[order], last[order]

    def dropped(self, keys: np.ndarray, prints: np.ndarray, holders: np.ndarray, min_documents: int) -> np.ndarray:
        """Positions of the probes whose line is in enough documents and whose holder is not the last of them."""
        if not len(self.prints):
            return np.zeros(0, np.int64)
        at = self.hash.places(keys.view(np.uint64))
        known = (at >= 0) & (self.prints[at] == prints)
        lost = known & (self.documents[at] >= min_documents) & (self.last[at] != holders)
        for key, code, documents, last in self.others:
            if documents >= min_documents:
                lost |= (keys == key) & (prints == code) & (holders != last)
        return np.flatnonzero(lost)


def repeated_lines(documents: DataFrame, min_chars: int, min_documents: int) -> DataFrame:
    """(doc_id, text_hash, dropped): the numbers of the lines that each document loses."""
    scratch = Scratch(documents.sparkSession)

    def start() -> Callable:
        def numbered(text: bytes | None) -> list[dict]:
            found: dict[bytes, list[int]] = {}
            for number, line in enumerate((text or b"").decode().split("\n")):
                if key := line_hash(line, min_chars):
                    found.setdefault(key, []).append(number)
            keys = np.frombuffer(b"".join(found), "<i8").reshape(-1, 2).tolist()
            return [{"key": k, "print": p, "numbers": n} for (k, p), n in zip(keys, found.values())]
        return lambda texts: [[numbered(t) for t in texts]]

    held = with_text_columns(documents, "text", "lines array<struct<key:bigint,print:bigint,numbers:array<int>>>", start, ["doc_id", "text_hash"])
    lines = scratch.keep(held.where("doc_id IS NOT NULL").select("doc_id", "text_hash", F.inline("lines")))
    shared = scratch.keep(lines.groupBy("key", "print").agg(F.count("*").alias("documents"), F.max("doc_id").alias("doc_id"))
                          .where("documents > 1"))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(parts, shared.count() // LINES_PER_SHARD)
    shard = F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard")
    entries = shared.select(shard, F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("copy"), "key", "print",
                            "documents", "doc_id", F.lit(0).cast("long").alias("text_hash"), F.lit(None).cast("array<int>").alias("numbers"))
    probes = lines.select(shard, F.pmod(F.hash("doc_id"), F.lit(COPIES)).alias("copy"), "key", "print",
                          F.lit(0).cast("long").alias("documents"), "doc_id", "text_hash", "numbers")

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, index, given = None, None, []
        for batch in batches:
            shard, copy, keys, prints, documents, holders = (c.to_numpy() for c in batch.columns[:6])
            new = (shard[1:] != shard[:-1]) | (copy[1:] != copy[:-1]) | ((documents[1:] > 0) != (documents[:-1] > 0))
            edges = [0, *(np.flatnonzero(new) + 1).tolist(), len(shard)]
            dropped = [np.zeros(0, np.int64)]
            for a, b in zip(edges, edges[1:]):
                if (shard[a], copy[a]) != group:
                    group, index, given = (shard[a], copy[a]), None, [[c[:0] for c in (keys, prints, documents, holders)]]
                if documents[a]:
                    given.append([c[a:b] for c in (keys, prints, documents, holders)])
                    continue
                index = index or LineShard(*(np.concatenate(c) for c in zip(*given)))
                dropped.append(a + index.dropped(keys[a:b], prints[a:b], holders[a:b], min_documents))
            at = pa.array(np.concatenate(dropped))
            yield pa.RecordBatch.from_arrays([batch.column(i).take(at) for i in (5, 6, 7)], ["doc_id", "text_hash", "numbers"])

    dealt = (entries.union(probes).repartition("shard", "copy")
             .sortWithinPartitions("shard", "copy", F.col("documents") == 0))
    # Rows repeated exactly send the same numbers, which count once.
    return (dealt.mapInArrow(probe, "doc_id bigint, text_hash bigint, numbers array<int>")
            .groupBy("doc_id", "text_hash").agg(F.flatten(F.collect_set("numbers")).alias("dropped")))


def drop_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``documents`` without the lines that at least ``min_documents`` of them share.

    Lines are compared without ASCII white space at their ends and with A-Z
    lower-cased; only those of at least ``min_chars`` characters count. Each such
    line stays, with all its repeats there, in the document with the largest
    ``doc_id`` that holds it. Replaces ``text`` and adds ``n_lines`` (before) and
    ``n_dropped``. A null or empty text is one empty line and comes back empty. A
    row without ``doc_id`` keeps its lines and does not count; repeated rows count
    as documents of their own, each of which loses only its own lines. Other columns
    stay as they are.
    """
    text_hash = F.xxhash64(F.col("text").cast("string"))
    drop = repeated_lines(documents.select(F.col("doc_id").cast("long"), "text", text_hash.alias("text_hash")), min_chars, min_documents)
    columns = [F.col(f"`{c}`") for c in documents.columns if c not in ("text", "n_lines", "n_dropped")]
    joined = documents.join(drop.select(F.col("doc_id").alias("__doc"), F.col("text_hash").alias("__hash"), F.col("dropped").alias("__dropped")),
                            (F.col("doc_id") == F.col("__doc")) & (text_hash == F.col("__hash")), "left")
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    rest = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "__dropped")
    kept = F.array_join(F.transform(rest, lambda i: F.get(lines, i)), "\n")
    return joined.select(
        *columns, F.when(F.col("__dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept).alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("__dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document, how many were dropped as repeats, and a digest of the text that stays."""
    kept = drop_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
