"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

Fingerprints that differ in at most two bits agree in two of four 16-bit blocks.
For each choice of two blocks, the fingerprints that share them form one tree:
sorted by Gray rank, fingerprints with the same leading bits stand together, and
their shared masked pattern becomes one upper node. Pairs of nodes are compared
from the top, adding up differing bits, so that a pair over the limit rules out
everything below it at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vinecast.llm.components import components, join_roots
from vinecast.llm.scratch import Scratch
from vinecast.llm.texts import with_text_columns

SEED = 42
MAX_BITS = 2
#: The tree's levels below the two shared blocks: leading bits that its nodes share.
LEVELS = (32, 40, 48, 56, 64)
#: Node pairs compared at once, and fingerprints indexed at once if their blocks allow it.
PAIRS_AT_ONCE = 2_000_000
CODES_AT_ONCE = 500_000


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The bits set in over half of the shingles' hashes, as a signed integer; repeats count."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(p, SEED) for p in parts), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i:i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def with_fingerprints(documents: DataFrame, shingle: int, keep: list[str] | None = None) -> DataFrame:
    """``documents`` with the signed 64-bit ``fingerprint`` of each text."""
    def start() -> Callable:
        return lambda texts: [[fingerprint(t, shingle) for t in texts]]

    return with_text_columns(documents, "text", "fingerprint bigint", start, keep)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Each code's place in the Gray sequence, in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(codes: np.ndarray, max_bits: int = MAX_BITS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of distinct ``codes`` with equal leading 32 bits that differ in at most ``max_bits`` bits."""
    order = np.argsort(gray_rank(codes))
    codes = codes[order]
    starts = []
    for bits in LEVELS:
        lead = codes >> np.uint64(64 - bits)
        starts.append(np.append(np.flatnonzero(np.append(True, lead[1:] != lead[:-1])), len(codes)))
    children = [np.searchsorted(below, above) for above, below in zip(starts, starts[1:])]
    roots = np.arange(len(starts[0]) - 1)
    work = [(0, roots, roots, np.zeros(len(roots), np.uint8))]
    while work:
        level, a, b, apart = work.pop()
        if level == len(children):
            yield order[a[a != b]], order[b[a != b]]
            continue
        first = children[level]
        n_a, n_b = first[a + 1] - first[a], first[b + 1] - first[b]
        many = n_a * n_b
        if many.sum() > PAIRS_AT_ONCE and len(a) > 1:
            half = len(a) // 2
            work += [(level, a[:half], b[:half], apart[:half]), (level, a[half:], b[half:], apart[half:])]
            continue
        pair = np.repeat(np.arange(len(a)), many)
        nth = np.arange(len(pair)) - np.repeat(np.cumsum(many) - many, many)
        x, y = first[a][pair] + nth // n_b[pair], first[b][pair] + nth % n_b[pair]
        once = (a[pair] != b[pair]) | (x <= y)
        x, y, pair = x[once], y[once], pair[once]
        node = codes[starts[level + 1][:-1]] >> np.uint64(64 - LEVELS[level + 1]) & np.uint64(0xFF)
        sum_apart = apart[pair] + np.bitwise_count(node[x] ^ node[y])
        near = sum_apart <= max_bits
        work.append((level + 1, x[near], y[near], sum_apart[near]))


def linked_fingerprints(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all of ``classes`` (node, fingerprint) within ``max_bits`` differing bits.

    Fingerprints must be distinct. Within one tree each connected group gives one
    link per member, not one per pair.
    """
    if max_bits > 2:
        raise ValueError("two equal blocks of four are sure only up to two differing bits")
    block = [F.shiftrightunsigned("fingerprint", 48 - 16 * i).bitwiseAND(0xFFFF) for i in range(4)]
    turned = []
    for shared in combinations(range(4), 2):
        order = [*shared, *(i for i in range(4) if i not in shared)]
        code = F.lit(0).cast("long")
        for place, i in enumerate(order):
            code = code.bitwiseOR(F.shiftleft(block[i], 48 - 16 * place))
        turned.append(F.struct(F.lit(10 * shared[0] + shared[1]).alias("blocks"), code.alias("code")))
    trees = (classes.select("node", F.explode(F.array(*turned)).alias("t")).select("node", "t.*")
             .withColumn("lead", F.shiftright("code", 32)))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: np.ndarray) -> pa.RecordBatch:
            nodes, codes = rows[0], rows[1].view(np.uint64)
            root = np.arange(len(nodes))
            for blocks in np.unique(rows[2]):
                at = np.flatnonzero(rows[2] == blocks)
                for a, b in close_pairs(codes[at], max_bits):
                    root = join_roots(root, at[a], at[b])
            other = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_arrays([pa.array(nodes[other]), pa.array(nodes[root[other]])], ["a", "b"])

        held = np.zeros((4, 0), np.int64)
        for batch in batches:
            held = np.hstack([held, np.vstack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])])
            if held.shape[1] >= CODES_AT_ONCE:
                whole = np.flatnonzero((held[3] != held[3][-1]) | (held[2] != held[2][-1]))
                if len(whole):
                    yield found(np.ascontiguousarray(held[:, :whole[-1] + 1]))
                    held = held[:, whole[-1] + 1:]
        if held.shape[1]:
            yield found(np.ascontiguousarray(held))

    dealt = trees.repartition("blocks", "lead").sortWithinPartitions("blocks", "lead")
    return dealt.select("node", "code", F.col("blocks").cast("long"), "lead").mapInArrow(link, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of each row of ``documents``.

    The component is the smallest id reachable over fingerprints that differ in at
    most ``max_bits`` bits. Texts are split at ASCII white space and A-Z
    lower-cased; a text shorter than ``shingle`` words is one shingle, and a null
    or blank one has fingerprint 0 and links like any other. Repeated rows come
    back repeatedly; a row without an id counts as the largest id, so it
    represents a group only where no other row does, and then has no component.
    """
    scratch = Scratch(documents.sparkSession)
    prints = scratch.keep(with_fingerprints(documents.select(F.col("doc_id").cast("long"), "text"), shingle, ["doc_id"]))
    classes = scratch.keep(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    reach = components(linked_fingerprints(classes.where("node IS NOT NULL"), max_bits), scratch)
    labels = classes.join(reach, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, one with the smallest ``doc_id``.

    Rows are grouped by their texts alone, also where they share an id or have none.
    A row without ``doc_id`` stays only where its whole group has none.
    """
    scratch = Scratch(documents.sparkSession)
    doc, text_hash = F.col("doc_id").cast("long"), F.xxhash64(F.col("text").cast("string"))
    prints = scratch.keep(with_fingerprints(documents.select(doc.alias("doc"), text_hash.alias("hash"), "text"), shingle, ["doc", "hash"]))
    classes = scratch.keep(prints.select("fingerprint", F.col("fingerprint").alias("node")).distinct())
    reach = components(linked_fingerprints(classes, max_bits), scratch)
    rows = scratch.keep(prints.groupBy("fingerprint", "doc", "hash").agg(F.count("*").alias("n"))
                        .join(reach.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                        .select(F.coalesce("component", "fingerprint").alias("group"), "doc", "hash", "n"))
    first = F.min(F.struct(F.col("doc").isNull().alias("unnamed"), "doc", "hash", "n")).alias("first")
    stay = scratch.keep(rows.groupBy("group").agg(first).select("first.*"))

    def same(other: DataFrame) -> Column:
        return doc.eqNullSafe(other["__doc"]) & (text_hash == other["__hash"])

    def named(some: DataFrame) -> DataFrame:
        return some.select(F.col("doc").alias("__doc"), F.col("hash").alias("__hash"))

    single, repeated = named(stay.where("n = 1")), named(stay.where("n > 1"))
    others = scratch.keep(named(rows).join(single.toDF("d", "h"), F.col("__doc").eqNullSafe(F.col("d")) & (F.col("__hash") == F.col("h")), "left_anti"))
    kept = documents.join(others, same(others), "left_anti")
    if repeated.isEmpty():
        return kept
    once = documents.join(repeated, same(repeated)).dropDuplicates(["__doc", "__hash"])
    return kept.union(once.select(documents.columns))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose three-word SimHash fingerprints differ in at most two bits."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
