"""Intermediate tables in the shared work folder, and texts taken from Arrow batches in small lots."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areaweave.session import new_run_dir

#: Bytes of text that a task works on at once; a longer text is a lot of its own.
LOT_BYTES = 1_000_000
#: Bits of the filter that goes before a join, as a power of two; 64 of them make a row.
FILTER_BITS = 26


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows to the shared work folder and read them again.

    Later jobs start from the files, so a lost executor costs no earlier work.
    """
    path = new_run_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def lots(batches: Iterator[pa.RecordBatch], text_column: int = 1) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Parts of the batches with their texts as UTF-8 bytes, a null text as an empty one."""
    for batch in batches:
        texts = [text or b"" for text in batch.column(text_column).cast(pa.binary()).to_pylist()]
        start = size = 0
        for k, text in enumerate(texts):
            size += len(text)
            if size >= LOT_BYTES or k == len(texts) - 1:
                yield batch.slice(start, k + 1 - start), texts[start:k + 1]
                start, size = k + 1, 0


def likely_in(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Drop most rows whose ``column`` has no equal in the only column of ``wanted``.

    Goes before a join that would else move all rows. The filter has a bit for each hash, so it
    never takes more than 2 ** 20 rows to every executor, and keeps every row that has an equal.
    """
    hash_bit = lambda name: F.xxhash64(name).bitwiseAND(F.lit(2 ** FILTER_BITS - 1))
    bits = (wanted.select(hash_bit(wanted.columns[0]).alias("bit")).groupBy(F.shiftright("bit", 6).alias("filter_word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("filter_bits")))
    place = hash_bit(column)
    return (rows.join(F.broadcast(bits), F.shiftright(place, 6) == F.col("filter_word"))
            .filter(F.getbit("filter_bits", place.bitwiseAND(F.lit(63)).cast("int")) == 1).select(*rows.columns))
