"""Language identification with string kernels.

Two texts are as alike as the share of letter runs of one to four bytes that
both contain (a blended-spectrum presence kernel, over hashed runs). A few
landmark texts stand for the whole training set (Nyström), and kernel ridge
regression on them gives one score per language. The kernel is a scalar product
of presence vectors, so landmarks and weights fold into one matrix, and texts are
scored in batches by a single product with it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vinecast.llm.texts import with_text_columns

BUCKETS = 1 << 14
LONGEST_RUN = 4
#: Landmark texts in all, unless the languages are so many that their least number comes to more.
LANDMARKS = 256
LEAST_LANDMARKS = 4
#: Training texts per language; a sample of about this size is drawn by hash of the id.
SAMPLE = 300
#: Training texts whose presence vectors are held at once.
TEXTS_AT_ONCE = 1024
PENALTY = 1e-3
UNKNOWN = "und"
#: Letters, and a few signs that count as numbers, like ² and Ⅷ.
_SIGN = re.compile(r"[^\W\d_]")
#: Bytes of lower-cased letters stand for themselves, all others for a gap.
_LETTERS = np.array([c if 97 <= c <= 122 or c >= 128 else 0 for c in range(256)], np.uint32)


def has_letter(text: bytes | None) -> bool:
    return any(sign[0].isalpha() for sign in _SIGN.finditer((text or b"").decode()))


def _unit(out: np.ndarray) -> np.ndarray:
    return out / np.sqrt(out.sum(1, keepdims=True))


def runs_held(texts: list[bytes]) -> np.ndarray:
    """One row per text, with 1 for each hashed letter run that it contains."""
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(out, texts):
        letters = _LETTERS[np.frombuffer(b" %b " % text.decode().lower().encode(), np.uint8)]
        run = letters
        for n in range(1, LONGEST_RUN + 1):
            if n > 1:
                run = run[:-1] << np.uint32(8) | letters[n - 1:]
            row[(run * np.uint32(0x9E3779B1) + np.uint32(n)) * np.uint32(0x85EBCA6B) >> np.uint32(18)] = 1
    return out


def packed_runs(text: bytes) -> bytes:
    """The text's row of ``runs_held`` as bits."""
    return np.packbits(runs_held([text]) > 0).tobytes()


@dataclass
class LanguageModel:
    """The languages, in the order of the columns of ``weights``."""

    languages: list[str]
    weights: np.ndarray

    def score(self, texts: list[bytes]) -> np.ndarray:
        return _unit(runs_held(texts)) @ self.weights


def fit(texts: list[bytes], languages: list[str], landmarks: int = LANDMARKS, penalty: float = PENALTY) -> LanguageModel:
    """One-versus-rest kernel ridge regression; each language's first texts are its share of the ``landmarks``.

    Each text is given by its ``packed_runs``.
    """
    def presence(some: list[bytes]) -> np.ndarray:
        return _unit(np.unpackbits(np.frombuffer(b"".join(some), np.uint8).reshape(len(some), -1), axis=1).astype(np.float32))

    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    own = np.searchsorted(names, languages)
    order = np.argsort(own, kind="stable")
    nth = np.arange(len(own)) - np.searchsorted(own[order], own[order])
    marks = presence([texts[i] for i in order[nth < max(LEAST_LANDMARKS, landmarks // len(names))]])
    between = (marks @ marks.T).astype(float)
    values, vectors = np.linalg.eigh(between)
    sound = values > 1e-6 * values.max()
    whiten = vectors[:, sound] / np.sqrt(values[sound])
    ridge = penalty * len(texts) * np.eye(whiten.shape[1])
    target = np.zeros((whiten.shape[1], len(names)))
    for i in range(0, len(texts), TEXTS_AT_ONCE):
        features = (presence(texts[i:i + TEXTS_AT_ONCE]) @ marks.T) @ whiten
        ridge += features.T @ features
        target += features.T @ np.where(own[i:i + TEXTS_AT_ONCE, None] == np.arange(len(names)), 1.0, -1.0)
    weights = (whiten @ np.linalg.solve(ridge, target)).astype(np.float32)
    return LanguageModel(names, marks.T @ weights)


def train(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from about ``sample`` texts of each language, drawn by hash; ``und`` is none.

    The driver gets which runs each text holds, in 2 kB, never the text.
    """
    labelled = labelled.where((F.col("lang") != UNKNOWN) & F.col("text").isNotNull())
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    texts = labelled.select(F.col("text").cast("binary").alias("text"), "lang", draw.alias("draw"))
    sizes = texts.groupBy("lang").agg(F.count("*").alias("n"), F.min("draw").alias("least"))
    # The least draw is always in, so that each language has a text even where one is repeated throughout.
    drawn = texts.join(F.broadcast(sizes), "lang").where((F.col("draw") * F.col("n") < sample) | (F.col("draw") == F.col("least")))

    def start() -> Callable:
        return lambda texts: [[packed_runs(t) if has_letter(t) else None for t in texts]]

    held = with_text_columns(drawn, "text", "runs binary", start, ["lang"]).where("runs IS NOT NULL")
    rows = sorted(held.select("runs", "lang").distinct().collect(), key=lambda r: (zlib.crc32(r[0]), r[1]))
    return fit([bytes(r[0]) for r in rows], [r[1] for r in rows])


def with_language(documents: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``lang_pred`` and a ``score`` from 0 to 1, from whole texts alone.

    The score says how clearly the language leads the next one. A text that is null
    or has no letters is ``und`` with score 0. If the model has learnt no language,
    that of every other text is null, with score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable:
        model = shared.value

        def predict(texts: list[bytes | None]) -> list:
            names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            at = [i for i, t in enumerate(texts) if has_letter(t)]
            if not model.languages:
                for i in at:
                    names[i] = None
                return [names, scores]
            for some in (at[i:i + 64] for i in range(0, len(at), 64)):
                found = model.score([texts[i] for i in some])
                best = found.argmax(1)
                ordered = np.sort(np.column_stack([found, np.full(len(found), -1.0)]), axis=1)
                lead = 1 / (1 + np.exp(-4 * (ordered[:, -1] - ordered[:, -2])))
                for i, b, s in zip(some, best.tolist(), lead.tolist()):
                    names[i], scores[i] = model.languages[b], s
            return [names, scores]
        return predict

    return with_text_columns(documents, "text", "lang_pred string, score double", start, keep)


def held_out() -> Column:
    """A fifth of the documents, by checksum of the id, that training never sees."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn languages from four fifths of the labelled documents and predict that of every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = with_language(documents, train(documents.where(~held_out())), ["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), F.coalesce("lang_pred", F.lit(UNKNOWN)).alias("lang_pred"), "score")
