"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept. All but the last
return them with the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinecast.llm.decontamination import contaminated, with_shared_passages
from vinecast.llm.language import UNKNOWN, train, with_language
from vinecast.llm.line_dedup import drop_repeated_lines
from vinecast.llm.packing import pack_documents
from vinecast.llm.scratch import Scratch
from vinecast.llm.simhash import without_near_duplicates

#: The workers that pack serve the other stages too, so they cache fewer words and drop them after each task.
CACHED_WORDS = 150_000


def beside(docs: DataFrame, added: list[str], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``stage``, which adds columns named ``added``, and return the documents' own columns, also those so named."""
    own = {c: f"__own_{c}" for c in docs.columns if c.lower() in added}
    return stage(docs.withColumnsRenamed(own)).select(*(F.col(own.get(c, c)).alias(c) for c in docs.columns))


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any letter, and state the language where the source did not.

    It stays open where no document states one to learn from.
    """
    model = train(docs)
    return beside(docs, ["lang_pred", "score"], lambda some: with_language(some, model).where(
        ~F.col("lang_pred").eqNullSafe(UNKNOWN)).withColumn("lang", F.coalesce("lang", "lang_pred")))


def dedupe_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that many documents repeat, but for one copy."""
    return beside(docs, ["n_lines", "n_dropped"], lambda some: drop_repeated_lines(some).withColumn("n_chars", F.length("text").cast("long")))


def dedupe_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that benchmark passages make up to a twentieth or more."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return beside(docs, ["n_words", "n_hit", "hit_spans", "hit_items"],
                  lambda some: with_shared_passages(some, benchmark).where(~contaminated()))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents' tokens into full training sequences."""
    return pack_documents(docs, cached_words=CACHED_WORDS, keep_words=False)


STAGES = [
    ("language", identify_language),
    ("lines", dedupe_lines),
    ("near duplicates", dedupe_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each result is written before the next stage reads it."""
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, data_dir))
    return docs
