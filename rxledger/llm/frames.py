"""Helpers shared by the text jobs: adding columns worked out from whole texts,
free column names, and joins whose small side is checked before a broadcast."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxledger.llm.words import slices
from rxledger.session import checkpoint_root

BROADCAST_BYTES = 8 << 20


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column has that name
    (names differ by more than case)."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = "_" + wanted
    return wanted


def with_text_columns(
    df: DataFrame, text: str, added: T.StructType, compute: Callable[[pa.Array], list[pa.Array]]
) -> DataFrame:
    """``df`` with the columns ``added``, which ``compute`` works out from an
    Arrow array of texts. It runs inside tasks, on a few megabytes of text at a
    time; ``added`` must not repeat a name of ``df``."""
    names = [*df.columns, *added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield pa.RecordBatch.from_arrays([*part.columns, *compute(part.column(text))], names=names)

    return df.mapInArrow(run, T.StructType([*df.schema.fields, *added.fields]))


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that
    later steps neither repeat its work nor lose it with an executor."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, row_bytes: Column | int, most: int | None = None) -> DataFrame:
    """``df``, saved, and marked for broadcast if its rows, ``row_bytes`` each,
    come to at most ``most`` bytes. A larger table is joined by shuffle."""
    df = saved(df)
    size = df.agg(F.sum(row_bytes if isinstance(row_bytes, Column) else F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(df) if size <= (BROADCAST_BYTES if most is None else most) else df


def bounded_sample(df: DataFrame, key: Column, most: int) -> DataFrame:
    """About ``most`` rows of ``df`` at most, picked by the hash of ``key``, so
    that the same table always gives the same sample."""
    rows = df.count()
    cells = 1 << 30
    return df if rows <= most else df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(cells)) < int(cells * most / rows))
