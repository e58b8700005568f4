"""Quality scores by a vote of the most similar labelled texts.

A text is the counts of its character runs, weighted by how rare they are among the
labelled texts. Singular vectors of the labelled texts span a small latent space
(latent semantic analysis). The labelled vectors there go to every task, each
document's cosines with all of them are computed in blocks, and its nearest
neighbours vote with their labels, weighted by cosine.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinecast.llm.language import held_out
from vinecast.llm.texts import with_text_columns

BUCKETS = 1 << 12
LONGEST_RUN = 3
#: Labelled texts of each label to learn from; a sample of about this size is drawn by hash of the text.
SAMPLE = 1000
DIMENSIONS = 64
NEIGHBOURS = 7
#: Votes weigh as this power of the cosine, so that one close neighbour outvotes several distant ones.
SHARPNESS = 8
TEXTS_AT_ONCE = 256
#: The score from which a text counts as good.
GOOD = 0.3
#: Stands for a word that repeats the one before it.
_AGAIN = b"\x01"


def term_weights(text: bytes | None) -> np.ndarray:
    """Damped counts of a text's hashed runs of one to three bytes, as a vector of length one; zero without words."""
    words = (text or b"").split()
    if not words:
        return np.zeros(BUCKETS, np.float32)
    shown = [words[0], *(_AGAIN if word == last else word for last, word in zip(words, words[1:]))]
    signs = np.frombuffer(b" %b " % b" ".join(shown), np.uint8).astype(np.uint32)
    counts, run = np.zeros(BUCKETS), signs
    for n in range(1, LONGEST_RUN + 1):
        if n > 1:
            run = run[:-1] << np.uint32(8) | signs[n - 1:]
        counts += np.bincount((run * np.uint32(0x9E3779B1) + np.uint32(n)) * np.uint32(0x85EBCA6B) >> np.uint32(20), minlength=BUCKETS)
    found = np.sqrt(counts)
    return (found / np.linalg.norm(found)).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class QualityModel:
    """``axes`` turns term weights into latent ones; ``known`` are the labelled texts there."""

    axes: np.ndarray
    known: np.ndarray
    labels: np.ndarray
    share: float

    def score(self, texts: list[bytes | None], neighbours: int = NEIGHBOURS) -> np.ndarray:
        """From 0 to 1; the share of good texts where nothing is similar."""
        out = np.full(len(texts), self.share)
        if not len(self.known):
            return out
        cosines = _unit(np.stack([term_weights(t) for t in texts]) @ self.axes) @ self.known.T
        count = min(neighbours, len(self.known))
        nearest = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
        weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0).astype(float) ** SHARPNESS
        total = weights.sum(1)
        return np.where(total > 0, (weights * self.labels[nearest]).sum(1) / np.maximum(total, 1e-300), out)


def fit(terms: np.ndarray, labels: np.ndarray, share: float, dimensions: int = DIMENSIONS) -> QualityModel:
    """Learn the latent space from one row of term weights per labelled text."""
    if not len(terms):
        return QualityModel(np.zeros((BUCKETS, 0), np.float32), np.zeros((0, 0), np.float32), labels, share)
    rarity = np.log((1 + len(terms)) / (1 + (terms > 0).sum(0))).astype(np.float32) + 1
    weighted = terms * rarity
    # The texts are fewer than the terms, so their products give the singular vectors with less memory.
    squares, sides = np.linalg.eigh(weighted @ weighted.T)
    sides = sides[:, squares > 1e-6 * squares[-1]][:, -dimensions:]
    axes = _unit(sides.T @ weighted).T * rarity[:, None]
    return QualityModel(axes, _unit(terms @ axes), labels.astype(float), share)


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Learn from about ``sample`` texts of each quality, 0 and 1.

    The driver gets term weights of fixed length, never texts. Documents without a
    label, words or id teach nothing.
    """
    marked = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality"))
    sizes = {r.quality: r["count"] for r in marked.groupBy("quality").count().collect()}
    share = sizes.get(1, 0) / sum(sizes.values()) if sizes else 0.5
    chances = F.array(*(F.lit(sample / max(1, sizes.get(q, 0))) for q in (0, 1)))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    chosen = marked.where(draw < F.get(chances, F.col("quality")))
    # At most about twice the sample, so it goes to the documents and not they to it.
    drawn = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def start() -> Callable:
        return lambda texts: [[term_weights(t).tobytes() for t in texts]]

    found = with_text_columns(drawn, "text", "terms binary", start, ["doc_id", "quality"]).distinct()
    rows = sorted(found.where(F.col("terms") != F.lit(term_weights(None).tobytes())).collect())
    terms = np.frombuffer(b"".join(r.terms for r in rows), np.float32).reshape(-1, BUCKETS)
    return fit(terms, np.array([r.quality for r in rows]), share)


def with_quality(documents: DataFrame, model: QualityModel, keep: list[str] | None = None) -> DataFrame:
    """``documents`` with a ``score`` from 0 to 1, from whole texts alone: the higher, the likelier good.

    A text that is null or has no words gets the share of good texts among all
    labelled ones, or 0.5 where there are none. ``keep`` lists the columns to return;
    a ``score`` that the documents have is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable:
        model = shared.value
        return lambda texts: [np.concatenate([model.score(texts[i:i + TEXTS_AT_ONCE]) for i in range(0, len(texts), TEXTS_AT_ONCE)]).tolist()]

    return with_text_columns(documents, "text", "score double", start, keep)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality from four fifths of the labelled documents and score every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(documents.where(~held_out()), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return with_quality(documents, model, ["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
