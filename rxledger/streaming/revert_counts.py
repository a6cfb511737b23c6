"""Counts matched reverts over the claim and revert streams, in any order of arrival.

Rows are added up per claim id within map tasks before the two streams meet. So the
join's state holds counts instead of rows, and a claim id that fills a stream costs
one row a task, not a pair for each of its claims and reverts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def counted(rows: DataFrame, count: str) -> DataFrame:
    """The distinct rows of each Arrow batch of a stream, and how often each occurs
    there, as the column ``count``. Unlike ``groupBy`` this keeps no state."""
    keys = rows.columns

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = pa.Table.from_batches([batch]).group_by(keys).aggregate([([], "count_all")])
            yield from sums.select([*keys, "count_all"]).rename_columns([*keys, count]).to_batches()

    return rows.mapInArrow(add_up, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), f"`{count}` bigint"]))


def new_reverts(claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """(``npi``, ``ndc``, ``reverted``): how many pairs of a valid claim and a valid
    revert that names its id each micro-batch completes."""
    sold = counted(claims.select("id", "npi", "ndc"), "claims")
    named = counted(reverts.select("claim_id"), "reverts")
    matched = sold.join(named, F.expr("id = claim_id"))
    return matched.select("npi", "ndc", (F.col("claims") * F.col("reverts")).alias("reverted"))
