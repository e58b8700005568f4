"""Columns computed from whole texts in Arrow batches, beside the columns a table has."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

#: Texts are handed over in lists of about this many bytes; a longer text comes alone.
BYTES_AT_ONCE = 4_000_000


def slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose values in a column of strings hold ``BYTES_AT_ONCE`` together."""
    start = size = 0
    for i, value in enumerate(batch.column(column)):
        size += len(value.as_buffer() or b"") if value.is_valid else 0
        if size >= BYTES_AT_ONCE:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def with_text_columns(df: DataFrame, text: str, fields: str, start: Callable[[], Callable[[list[bytes | None]], list]],
                      keep: list[str] | None = None) -> DataFrame:
    """``df`` with columns made from its texts.

    ``start`` runs once per task and gives a function from a list of texts, as
    UTF-8 or None, to one list or Arrow array per field of ``fields`` (a DDL
    string). ``keep`` names the columns of ``df`` to return, by default all. A
    column of ``df`` that has the name of a new one is replaced.
    """
    new = StructType.fromDDL(fields)
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in {f.lower() for f in new.names}]
    # A text that is returned anyway is sent once.
    sent = text in kept and df.schema[text].dataType == StringType()
    extra = [] if sent else [F.col(f"`{text}`").cast("string").alias("__text")]
    source, at = df.select(*(F.col(f"`{c}`") for c in kept), *extra), kept.index(text) if sent else len(kept)
    schema = StructType([source.schema[c] for c in kept] + new.fields)
    types = [pa.field(f.name, t) for f, t in zip(new.fields, _arrow_types(new))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for whole in batches:
            for batch in slices(whole, at):
                made = compute(batch.column(at).cast(pa.binary()).to_pylist())
                made = [v if isinstance(v, pa.Array) else pa.array(v, t.type) for v, t in zip(made, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *made], [*kept, *new.names])

    return source.mapInArrow(run, schema)


def _arrow_types(schema: StructType) -> list[pa.DataType]:
    from pyspark.sql.pandas.types import to_arrow_type

    return [to_arrow_type(f.dataType) for f in schema.fields]
