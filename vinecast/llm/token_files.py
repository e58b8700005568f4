"""Entropy-coded token files: canonical Huffman codes in independent blocks.

A folder holds one row per block of documents, in ascending order of document
id: the document ids and their token counts, the code lengths that rebuild the
canonical code, the documents' bit streams, each starting at a 32-bit boundary,
and a bit offset for every ``SPACING`` tokens. Decoding looks codes up in a table
and runs from all these offsets at once; a block needs no other block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinecast.llm.scratch import Scratch
from vinecast.llm.tokens import ID, text_encoder, tokenizer_file

LONGEST_CODE = 18
SPACING = 256
#: Words that a task keeps the ids of; more than by default, as it holds no documents besides.
CACHED_WORDS = 900_000
#: A block ends with the document that brings it to this many tokens.
BLOCK_TOKENS = 2_000_000
BLOCKS = ("part int, start_in_part bigint, doc_ids array<bigint>, n_tokens array<int>, "
          "payload binary, checkpoints binary")


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits, by package-merge; 0 where a count is 0."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols do not fit codes of {longest} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.int64)
    packages, is_leaf = np.zeros(0, np.int64), []
    for _ in range(longest):
        both = np.concatenate([leaves, packages])
        order = np.argsort(both, kind="stable")
        is_leaf.append(order < len(leaves))
        both = both[order][:len(both) // 2 * 2]
        packages = both[::2] + both[1::2]
    taken = 2 * len(leaves) - 2
    for leaf in reversed(is_leaf):
        n = int(leaf[:taken].sum())
        lengths[used[:n]] += 1
        taken = 2 * (taken - n)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then of symbol."""
    codes = np.zeros(len(lengths), np.uint32)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    widths = lengths[order].astype(np.int64)
    space = np.cumsum(1 << (LONGEST_CODE - widths)) - (1 << (LONGEST_CODE - widths))
    codes[order] = space >> (LONGEST_CODE - widths)
    return codes


def decoding_table(lengths: np.ndarray) -> np.ndarray:
    """For any next ``LONGEST_CODE`` bits, the symbol times 32 plus its code length."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    widths = lengths[order].astype(np.int64)
    table = np.repeat((order << 5 | widths).astype(np.uint32), 1 << (LONGEST_CODE - widths))
    return np.pad(table, (0, (1 << LONGEST_CODE) - len(table)), constant_values=1)


def encode(docs: list[np.ndarray], codes: np.ndarray, lengths: np.ndarray) -> list[tuple[bytes, np.ndarray]]:
    """Each document's bit stream, in whole 32-bit words, and its bit offset at every ``SPACING`` tokens."""
    sizes = np.array([len(d) for d in docs])
    ids = np.concatenate([*docs, np.zeros(0, ID)]).astype(np.int64)
    widths = lengths[ids].astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(widths)])
    edges = np.concatenate([[0], np.cumsum(sizes)])
    words = -(-(ends[edges[1:]] - ends[edges[:-1]]) // 32)
    first = np.concatenate([[0], np.cumsum(words)])
    at = ends[:-1] + np.repeat(32 * first[:-1] - ends[edges[:-1]], sizes)
    placed = codes[ids].astype(np.uint64) << (64 - widths - (at & 31)).astype(np.uint64)
    word = at >> 5
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    out = np.zeros(first[-1] + 1, np.uint64)
    if len(starts):
        # Codes are shorter than a word, so those that start in it never overlap and only reach into the next.
        both = np.add.reduceat(placed >> np.uint64(32), starts), np.add.reduceat(placed & np.uint64(0xFFFFFFFF), starts)
        out[word[starts]] = both[0]
        out[word[starts] + 1] |= both[1]
    raw = out.astype(">u4").tobytes()
    return [(raw[4 * a:4 * b], (at[i:j:SPACING] - 32 * a).astype("<u4"))
            for a, b, i, j in zip(first[:-1].tolist(), first[1:].tolist(), edges[:-1].tolist(), edges[1:].tolist())]


def decode(payload: bytes, checkpoints: np.ndarray, sizes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """All ids of a block, read from every checkpoint at once."""
    data = np.frombuffer(payload + bytes(8), np.uint8).astype(np.uint32)
    peek = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    runs = -(-sizes // SPACING)
    left = np.full(runs.sum(), SPACING)
    last = np.cumsum(runs) - 1
    left[last[runs > 0]] = (sizes - (runs - 1) * SPACING)[runs > 0]
    start = np.cumsum(left) - left
    out = np.empty(left.sum(), ID)
    at = checkpoints.astype(np.int64)
    order = np.argsort(-left, kind="stable")
    at, start, left = at[order], start[order], left[order]
    for step in range(SPACING):
        n = np.searchsorted(-left, -step)
        if n == 0:
            break
        at, start = at[:n], start[:n]
        found = table[peek[at >> 3] >> (14 - (at & 7)).astype(np.uint32) & ((1 << LONGEST_CODE) - 1)]
        out[start + step] = found >> 5
        at = at + (found & 31)
    return out


def write_tokens(documents: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2,
                 plain_tokens: bool = False) -> None:
    """Write the ids of all documents to the folder ``path`` in ascending order of ``doc_id``.

    Takes ``doc_id`` and ``text``; a null text counts as empty, and each document
    ends with ``end_id``. Repeated rows are written repeatedly, null ids first;
    other columns are ignored. An empty table gives a folder without blocks. With
    ``plain_tokens`` the strings of special tokens in a text are ordinary text.
    """
    spark, scratch, file = documents.sparkSession, Scratch(documents.sparkSession), tokenizer_file(tokenizer)
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(file, CACHED_WORDS, plain_tokens), np.array([end_id], ID).tobytes()
        small = np.dtype("<u2") if encoder.tokenizer.get_vocab_size() <= 1 << 16 else ID
        for batch in batches:
            ids = [np.frombuffer(t + end, ID).astype(small).tobytes()
                   for t in encoder.encode(t.as_py() for t in batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array([small.itemsize] * len(ids), pa.int32())],
                ["doc_id", "ids", "width"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for width in set(batch.column(1).to_pylist()):
                ids = b"".join(batch.column(0).filter(pc.equal(batch.column(1), width)).to_pylist())
                seen = np.bincount(np.frombuffer(ids, f"<u{width}"), minlength=len(total))
                seen[:len(total)] += total
                total = seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    tokens = scratch.keep(documents.mapInArrow(tokenize, "doc_id bigint, ids binary, width int"), "zstd")
    counts = tokens.select("ids", "width").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n")).collect()
    histogram = np.zeros(max([end_id, *(r[0] for r in counts)]) + 1, np.int64)
    for symbol, n in counts:
        histogram[symbol] = n
    lengths = code_lengths(histogram)
    parts = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    bounds = tokens.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 10 * parts)).first()[0] or []
    code = spark.sparkContext.broadcast((canonical_codes(lengths), lengths, np.array(bounds, np.int64)))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, widths, edges = code.value
        for whole in batches:
            for batch in (whole.slice(i, 32) for i in range(0, whole.num_rows, 32)):
                docs = [np.frombuffer(ids.as_buffer(), f"<u{w}") for ids, w in
                        zip(batch.column(1), batch.column(2).to_pylist())]
                coded = encode(docs, codes, widths)
                part = [0 if d is None else int(np.searchsorted(edges, d)) for d in batch.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part, pa.int32()), batch.column(0), pa.array([len(d) for d in docs], pa.int32()),
                     pa.array([c[0] for c in coded], pa.binary()), pa.array([c[1].tobytes() for c in coded], pa.binary())],
                    ["part", "doc_id", "n_tokens", "payload", "checkpoints"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        written = size = 0

        def block() -> pa.RecordBatch:
            words = np.cumsum([0, *(len(r[3]) // 4 for r in held)])[:-1]
            points = b"".join((np.frombuffer(r[4], "<u4") + np.uint64(32 * w)).astype("<u8").tobytes()
                              for r, w in zip(held, words.tolist()))
            row = [held[0][0], written, [r[1] for r in held], [r[2] for r in held], b"".join(r[3] for r in held), points]
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)],
                                              ["part", "start_in_part", "doc_ids", "n_tokens", "payload", "checkpoints"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and (size >= BLOCK_TOKENS or row[0] != held[0][0]):
                    yield block()
                    written = 0 if row[0] != held[0][0] else written + size
                    held, size = [], 0
                held.append(row)
                size += row[2]
        if held:
            yield block()

    coded = tokens.mapInArrow(compress, "part int, doc_id bigint, n_tokens int, payload binary, checkpoints binary")
    ordered = coded.repartitionById(parts, "part").sortWithinPartitions("part", "doc_id")
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")
    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "code_lengths binary").coalesce(1).write.parquet(f"{path}/code")
    scratch.drop(tokens)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder that ``write_tokens`` wrote.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` as little-endian unsigned 32-bit integers.
    """
    lengths = np.frombuffer(spark.read.parquet(f"{path}/code").first()[0], np.uint8)
    stored = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    sizes = stored.groupBy("part").agg(F.sum(F.expr("aggregate(n_tokens, 0L, (a, n) -> a + n)"))).collect()
    starts, total = {}, 0
    for part, n in sorted(sizes):
        starts[part] = total
        total += n
    shared = spark.sparkContext.broadcast((lengths, starts))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        widths, before = shared.value
        table = decoding_table(widths)
        for batch in batches:
            for part, start, docs, n, payload, points in zip(*batch.columns):
                n = np.array(n.as_py(), np.int64)
                ids = decode(payload.as_py(), np.frombuffer(points.as_buffer(), "<u8"), n, table).tobytes()
                ends = np.cumsum(n)
                first = (ends - n).tolist()
                for i in range(0, len(n), 256):
                    yield pa.RecordBatch.from_arrays(
                        [docs.values.slice(i, 256), pa.array(ends[i:i + 256] - n[i:i + 256] + before[part.as_py()] + start.as_py()),
                         pa.array(n[i:i + 256]), pa.array([ids[4 * a:4 * b] for a, b in zip(first[i:i + 256], ends[i:i + 256].tolist())], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    return stored.mapInArrow(expand, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids to token files, read them back, and report each document's place and checksum."""
    path = Scratch(spark).path()
    write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
