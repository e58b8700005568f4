"""Near-duplicate embeddings by randomised-rotation binary codes.

Each vector is turned at random and stored as the signs of its coordinates, with a
factor that corrects for what rounding to signs loses. The product of one vector's
code with another's turned coordinates, divided by the factor, estimates their
cosine without bias. For a pair at the threshold the estimate's error has a firm
bound, so pairs whose estimate stays below it are settled; all others get their
cosine computed exactly.

Only vectors of one label are compared. In small groups every pair is estimated.
In large ones, vectors meet where a band of signs agrees, in so many independent
bands that a linked pair misses all of them with a probability under ``MISS``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinecast.llm.components import components, join_roots
from vinecast.llm.scratch import Scratch

THRESHOLD = 0.98
MISS = 1e-12
#: Vectors of one bucket that meet in one task; larger buckets are split into pairs of blocks.
BLOCK = 2048
#: What sending a vector to one more bucket costs, in comparisons of two vectors.
COPY_COST = 200
PAIRS_AT_ONCE = 1 << 16


@lru_cache(maxsize=64)
def rotation(size: int, number: int = 0) -> np.ndarray:
    """A random orthogonal matrix, the same on every machine."""
    random = np.random.default_rng((size, number))
    q, r = np.linalg.qr(random.standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def bands(bits: int, threshold: float) -> int:
    """How many bands of ``bits`` signs find a pair at the threshold but for a chance of ``MISS``."""
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return 1 if bits == 0 else math.ceil(math.log(MISS) / math.log(1 - agree))


def band_bits(size: int, threshold: float) -> int:
    """The band length with the least work per vector in a group of ``size``."""
    return min(range(31), key=lambda bits: bands(bits, threshold) * (COPY_COST + size / 2 ** (bits + 1)))


def binary_codes(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sign bits of the turned unit vectors, and the cosine between each vector and its code."""
    turned = units @ rotation(units.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / math.sqrt(units.shape[1])


def linked_pairs(a: dict, b: dict, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs from a and b whose cosine reaches the threshold."""
    size = a["units"].shape[1]
    signs = np.unpackbits(a["codes"], axis=1, count=size).astype(np.float32) * 2 - 1
    estimate = signs @ (b["units"] @ rotation(size)).T.astype(np.float32) / (math.sqrt(size) * a["factors"][:, None])
    error = np.sqrt(np.maximum(0, 1 - a["factors"] ** 2)) / a["factors"] * math.sqrt(1 - threshold**2)
    x, y = np.nonzero(estimate >= (threshold - error - 1e-4)[:, None])
    sure = [np.einsum("ij,ij->i", a["units"][x[i:i + PAIRS_AT_ONCE]], b["units"][y[i:i + PAIRS_AT_ONCE]]) >= threshold
            for i in range(0, len(x), PAIRS_AT_ONCE)]
    linked = np.concatenate([np.zeros(0, bool), *sure])
    return x[linked], y[linked]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists of numbers."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(len(whole), -1)


def _side(rows: pa.Table) -> dict[str, np.ndarray]:
    codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(len(rows), -1)
    return {"node": rows["node"].to_numpy(), "copies": rows["copies"].to_numpy(), "units": _matrix(rows["unit"]),
            "codes": codes, "factors": rows["factor"].to_numpy(), "buckets": _matrix(rows["buckets"])}


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of each row of ``vectors``.

    Takes ``vec_id``, ``embedding`` and ``label``. Two vectors are linked if their
    labels are equal and their cosine is at least ``threshold``; the component is
    the smallest id that links reach. A vector that is null or zero, or holds null
    or non-finite numbers, or has no label, links with nothing, nor do vectors of
    different length. Equal vectors are compared once and counted as often as they
    occur, also under one id. A component whose vectors all lack an id has none.
    Other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession)
    sound = F.expr("""label IS NOT NULL AND exists(embedding, x -> x <> 0)
        AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))""")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>"))
    rows = scratch.keep(rows.withColumn("embedding", F.when(sound, F.col("embedding"))))
    # Different vectors can share an id or have none, so each distinct vector is a node of its own.
    grouped = rows.where("embedding IS NOT NULL").groupBy("label", "embedding").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
    classes = scratch.keep(grouped.withColumn("node", F.monotonically_increasing_id()))
    lengths = F.array(*(F.lit(band_bits(2**power, threshold)) for power in range(41)))
    groups = classes.groupBy("label", F.size("embedding").alias("size")).agg(
        F.get(lengths, F.ceil(F.log2(F.count("*"))).cast("int")).alias("bits"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = batch.select(["size", "bits"]).to_pandas()
            for (size, bits), at in kinds.groupby(["size", "bits"]).indices.items():
                some = batch.take(pa.array(at))
                units = _matrix(some["embedding"])
                units = units / np.abs(units).max(1, keepdims=True)
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                count = bands(int(bits), threshold)
                turned = [units @ rotation(int(size), 1 + i) > 0 for i in range(-(-count * bits // size))]
                signs = np.hstack([np.zeros((len(at), 0), bool), *turned])[:, :count * bits].reshape(len(at), count, bits)
                codes, factors = binary_codes(units)
                yield pa.RecordBatch.from_arrays(
                    [some["label"], pa.array([size] * len(at), pa.int32()), some["node"], some["copies"], pa.array(list(units)),
                     pa.array([c.tobytes() for c in codes]), pa.array(factors),
                     pa.array(list(signs @ (1 << np.arange(bits, dtype=np.int64))), pa.list_(pa.int64()))],
                    ["label", "size", "node", "copies", "unit", "code", "factor", "buckets"])

    coded = scratch.keep(classes.drop("least").withColumn("size", F.size("embedding")).join(groups, ["label", "size"]).mapInArrow(
        encode, "label string, size int, node bigint, copies bigint, unit array<double>, code binary, factor double, buckets array<bigint>"))
    place = ["label", "size", "band", "bucket"]
    spread = coded.select("*", F.posexplode("buckets").alias("band", "bucket"))
    blocks = (spread.groupBy(place).count().where("count > 1")
              .select(*place, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    meetings = (spread.join(blocks, place).withColumn("block", block)
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))

    def link(table: pa.Table) -> pa.Table:
        block, low, high = (table[c][0].as_py() if c != "block" else table[c].to_numpy() for c in ("block", "low", "high"))
        a, b = _side(table.filter(pa.array(block == low))), _side(table.filter(pa.array(block == high)))
        x, y = linked_pairs(a, b, threshold)
        step = PAIRS_AT_ONCE
        band = table["band"][0].as_py()
        # Pairs that share an earlier band have met there.
        met = [(a["buckets"][x[i:i + step], :band] == b["buckets"][y[i:i + step], :band]).any(1) for i in range(0, len(x), step)]
        new = ~np.concatenate([np.zeros(0, bool), *met])
        new &= (x < y) if low == high else True
        x, y = x[new], y[new]
        nodes, at = np.unique(np.concatenate([a["node"][x], b["node"][y]]), return_inverse=True)
        links = np.bincount(at, np.concatenate([b["copies"][y], a["copies"][x]]), len(nodes)).astype(np.int64)
        root = join_roots(np.arange(len(nodes)), at[:len(x)], at[len(x):])
        return pa.table({"node": nodes, "links": links, "root": nodes[root]})

    linked = scratch.keep(meetings.groupBy(*place, "low", "high").applyInArrow(link, "node bigint, links bigint, root bigint"))
    reach = components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")), scratch)
    placed = scratch.keep(classes.join(linked.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(reach, "node", "left")
                          .withColumn("component", F.coalesce("component", "node")))
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    found = placed.join(least, "component").select("label", "embedding", "component_id",
                                                   (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.join(found, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all embeddings of equal label whose cosine is at least 0.98, and keep one of each connected group."""
    found = near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
