"""Pack tokenised documents into fixed windows with hardly any padding.

Whole windows are cut from long documents first. What remains of each document
falls into one of ``CLASSES`` length classes. Shallow combinations of classes
that fill a window are enumerated, and non-negative least squares finds how
often to repeat each so that together they use up the histogram of remainders.
The counts are rounded down; remainders left over fill the gaps, cut where a
window ends. The last tokens go into windows of a power of two, which need no
padding.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinecast.llm.tokens import CACHED_WORDS, ID, text_encoder, tokenizer_file

WINDOW = 1024
CLASSES = 16
DEPTH = 4
#: Documents are packed together until they hold this many tokens.
TOKENS_AT_ONCE = 2_000_000
PIECES_AT_ONCE = 1024
PIECES = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
          "`offset` bigint, ids binary")


def combinations() -> np.ndarray:
    """One column for each way in which up to ``DEPTH`` length classes fill a window."""
    ways = [w for n in range(1, DEPTH + 1)
            for w in combinations_with_replacement(range(1, CLASSES + 1), n) if sum(w) == CLASSES]
    return np.array([[w.count(c) for w in ways] for c in range(1, CLASSES + 1)], float)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 with the least ``|a x - b|``, by the active-set method."""
    x = np.zeros(a.shape[1])
    free = np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        gain = np.where(free, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        free[gain.argmax()] = True
        while True:
            z = np.zeros_like(x)
            z[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            below = free & (z <= 1e-12)
            if not below.any():
                x = z
                break
            step = (x[below] / np.maximum(x[below] - z[below], 1e-300)).min()
            x += step * (z - x)
            free &= x > 1e-12
            x[~free] = 0
    return x


def pack(lengths: np.ndarray, window: int = WINDOW) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of pieces (document, start, length) that cover every token once.

    All sequences fill the window but for the last few, whose sizes are powers of two.
    """
    rest: list[list[tuple[int, int, int]]] = [[] for _ in range(CLASSES + 1)]
    for doc, n in enumerate(lengths.tolist()):
        whole = n - n % window
        for start in range(0, whole, window):
            yield [(doc, start, window)]
        if n > whole:
            rest[-(-(n - whole) * CLASSES // window)].append((doc, whole, n - whole))
    ways = combinations()
    repeats = nonnegative_least_squares(ways, np.array([len(r) for r in rest[1:]], float))
    planned = []
    for way in np.flatnonzero(repeats >= 1):
        classes = np.repeat(np.arange(1, CLASSES + 1), ways[:, way].astype(int)).tolist()
        for _ in range(int(repeats[way])):
            if any(len(rest[c]) < classes.count(c) for c in classes):
                break
            planned.append([rest[c].pop() for c in classes])
    loose = deque(piece for pieces in rest for piece in pieces)

    def fill(pieces: list[tuple[int, int, int]], room: int) -> list[tuple[int, int, int]]:
        while room:
            doc, start, length = loose.popleft()
            taken = min(room, length)
            pieces.append((doc, start, taken))
            if length > taken:
                loose.appendleft((doc, start + taken, length - taken))
            room -= taken
        return pieces

    left = sum(p[2] for p in loose)
    while planned:
        pieces = planned.pop()
        room = window - sum(p[2] for p in pieces)
        while room > left and planned:
            freed = planned.pop(0)
            loose.extend(freed)
            left += sum(p[2] for p in freed)
        if room > left:
            loose.extend(pieces)
            left += window - room
            break
        yield fill(pieces, room)
        left -= room
    while left:
        size = min(window, 1 << (left.bit_length() - 1))
        yield fill([], size)
        left -= size


def pack_documents(documents: DataFrame, tokenizer: str | None = None, window: int = WINDOW,
                   end_id: int = 0, cached_words: int = CACHED_WORDS,
                   keep_words: bool = True, plain_tokens: bool = False) -> DataFrame:
    """The pieces of all documents with their place in the packed sequences.

    Takes ``doc_id`` and ``text``; a null text counts as empty, and each document
    ends with ``end_id``. Returns for each piece its document, where it starts
    there, its length, the document's tokens, its sequence and offset in it, and
    its ids as little-endian unsigned 32-bit integers. Every row counts as a
    document of its own, so repeated rows are packed repeatedly; other columns
    are ignored. An empty table gives no pieces.

    Each task packs the documents it reads, so nothing is shuffled, and holds
    ``TOKENS_AT_ONCE`` tokens at most besides one document, and the ids of
    ``cached_words`` words; fewer take less memory and more time. With ``keep_words``, a worker keeps them
    for its next task. With ``plain_tokens`` the strings of special tokens in a text are ordinary text.
    """
    path, end = tokenizer_file(tokenizer), np.array([end_id], ID).tobytes()

    def packed(ids: list, tokens: list[bytes], first: int) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        kinds = [pa.int64()] * 6 + [pa.binary()]
        rows: list[tuple] = []
        lengths = np.array([len(t) // ID.itemsize for t in tokens])
        for sequence, pieces in enumerate(pack(lengths, window), first):
            offset = 0
            for doc, start, length in pieces:
                rows.append((ids[doc], start, length, int(lengths[doc]), sequence, offset,
                             tokens[doc][ID.itemsize * start:ID.itemsize * (start + length)]))
                offset += length
            if len(rows) >= PIECES_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path, cached_words, plain_tokens)
        # A group of documents cannot fill more sequences than it has tokens, so ranges of that size never meet.
        sequence = TaskContext.get().partitionId() << 40
        ids: list = []
        tokens: list[bytes] = []
        held = 0
        for batch in batches:
            texts = (t.as_py() for t in batch.column(1))
            for doc_id, coded in zip(batch.column(0).to_pylist(), encoder.encode(texts), strict=True):
                ids.append(doc_id)
                tokens.append(coded + end)
                held += len(coded) // ID.itemsize + 1
                if held >= TOKENS_AT_ONCE:
                    yield from packed(ids, tokens, sequence)
                    sequence += held
                    ids, tokens, held = [], [], 0
        if ids:
            yield from packed(ids, tokens, sequence)
        if not keep_words:
            text_encoder.cache_clear()

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences; one row per piece, with a checksum of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
