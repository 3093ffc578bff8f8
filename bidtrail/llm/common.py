"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text that one step of a Python task works on at once.
SLICE_BYTES = 16 << 20


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most about ``most`` bytes of ``text`` (a longer text has its own batch)."""
    for batch in batches:
        start = size = 0
        column = batch.column(batch.schema.get_field_index(text))
        for row, length in enumerate(pa.compute.binary_length(column).to_pylist()):
            if size and size + (length or 0) > most:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length or 0
        if start < batch.num_rows:
            yield batch.slice(start)


def append_columns(df: DataFrame, text: str, fields: str,
                   compute: Callable[[pa.RecordBatch], Sequence[pa.Array]]) -> DataFrame:
    """All columns of ``df`` and the new ``fields``, which ``compute`` makes from each Arrow batch.

    Columns of ``df`` that carry the name of a new field are replaced.
    """
    added = StructType.fromDDL(fields)
    kept = df.drop(*(name for name in added.names if name != text))
    replaces_text = text in added.names
    schema = StructType([f for f in kept.schema.fields if not (replaces_text and f.name == text)] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            columns = [c for c, name in zip(batch.columns, batch.schema.names)
                       if not (replaces_text and name == text)]
            yield pa.RecordBatch.from_arrays([*columns, *compute(batch)], names=schema.names)

    return kept.mapInArrow(run, schema)


def text_bytes(batch: pa.RecordBatch, text: str) -> list[bytes | None]:
    """The texts of a batch as UTF-8 bytes."""
    return batch.column(batch.schema.get_field_index(text)).cast(pa.binary()).to_pylist()


def number_array(values: Sequence[float], kind: str) -> F.Column:
    """A constant array column; it is parsed once when the query is planned."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(f"array<{kind}>")
