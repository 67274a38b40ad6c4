"""Reading the corpus tables, and keeping intermediate tables where every executor finds them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from proclens.session import new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder; any path that Spark's readers open will do."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table under the session's checkpoint folder and read it back.

    Later steps then start from files that survive a lost executor, read only
    the columns they need, and never repeat the work that led here.
    """
    path = new_work_dir(table.sparkSession, name)
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def with_fields(table: DataFrame, **fields: DataType) -> StructType:
    """The schema of a table with further nullable fields at its end."""
    return StructType([*table.schema.fields, *(StructField(name, kind) for name, kind in fields.items())])


def sliced(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that what is made of a batch stays small."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)
    free_buffers()


def free_buffers() -> None:
    """Give unused Arrow memory back to the system; Python workers outlive their tasks."""
    pa.default_memory_pool().release_unused()


def hashed_share(*columns: str) -> Column:
    """A number in [0, 1) drawn from a hash of the columns, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)
