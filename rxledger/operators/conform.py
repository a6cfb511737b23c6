"""Validation of raw records against the declared layouts.

A raw table holds text values and the ``file`` each row came from. Each
declared column has a typed value that is null when the text breaks the
column's rule; a row is valid when no typed value is null. Valid rows are
kept as typed tables, invalid rows are reported with the names of their bad
columns. Everything here is a narrow projection or filter (no shuffle), except
the per-dataset reports, which are single-row global aggregates.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.parsing import (
    is_null_token,
    null_token_to_null,
    parse_number,
    parse_timestamp,
)
from rxledger.layouts import PHARMACY_COLUMNS


def pharmacy_values() -> dict[str, Column]:
    """Typed value of each roster column: the text unless it is a null token."""
    return {c: null_token_to_null(c) for c in PHARMACY_COLUMNS}


def claim_values() -> dict[str, Column]:
    """Typed value of each claim column; null when the text is invalid."""
    return {
        "id": F.col("id"),
        "npi": F.col("npi"),
        "ndc": F.col("ndc"),
        "price": parse_number("price"),
        "quantity": parse_number("quantity"),
        "timestamp": parse_timestamp("timestamp"),
    }


def revert_values() -> dict[str, Column]:
    """Typed value of each revert column; null when the text is invalid."""
    return {
        "id": F.col("id"),
        "claim_id": F.col("claim_id"),
        "timestamp": parse_timestamp("timestamp"),
    }


def claim_casts() -> dict[str, Column]:
    """Typed claim values for rows already known valid: a text that passed
    its rule always casts, so the rules need not run again."""
    return {
        "id": F.col("id"),
        "npi": F.col("npi"),
        "ndc": F.col("ndc"),
        "price": F.col("price").try_cast("double"),
        "quantity": F.col("quantity").try_cast("double"),
        "timestamp": F.col("timestamp").try_cast("timestamp_ntz"),
    }


def revert_casts() -> dict[str, Column]:
    """Typed revert values for rows already known valid."""
    return {
        "id": F.col("id"),
        "claim_id": F.col("claim_id"),
        "timestamp": F.col("timestamp").try_cast("timestamp_ntz"),
    }


def pharmacy_casts() -> dict[str, Column]:
    """Roster values for rows already known valid (kept as written)."""
    return {c: F.col(c) for c in PHARMACY_COLUMNS}


VALUE_RULES = {
    "pharmacies": pharmacy_values,
    "claims": claim_values,
    "reverts": revert_values,
}

# Column whose text identifies a record in the rejected-row report.
RECORD_ID_COLUMN = {"pharmacies": "npi", "claims": "id", "reverts": "id"}


def all_valid(values: Mapping[str, Column]) -> Column:
    """True when every typed value is present."""
    cond = None
    for v in values.values():
        term = v.isNotNull()
        cond = term if cond is None else cond & term
    return cond


def bad_columns(values: Mapping[str, Column]) -> Column:
    """Names of the columns whose typed value is null, in declared order."""
    return F.array_compact(F.array(*[F.when(v.isNull(), F.lit(name)) for name, v in values.items()]))


def _conform(raw: DataFrame, values: Mapping[str, Column], casts: Mapping[str, Column]) -> DataFrame:
    """Keep rows passing every rule, then type them with plain casts. The
    rules run once, in the filter; the projection only casts."""
    cols = [v.alias(name) for name, v in casts.items()]
    if "file" in raw.columns:
        cols.append(F.col("file"))
    return raw.where(all_valid(values)).select(*cols)


def conform_pharmacies(raw: DataFrame) -> DataFrame:
    """Roster lines whose chain and npi are both present, kept as written."""
    return _conform(raw, pharmacy_values(), pharmacy_casts())


def conform_claims(raw: DataFrame) -> DataFrame:
    """Claims whose six values are all valid, typed; repeats stay."""
    return _conform(raw, claim_values(), claim_casts())


def conform_reverts(raw: DataFrame) -> DataFrame:
    """Reverts whose id, claim_id and timestamp are valid, typed; repeats stay."""
    return _conform(raw, revert_values(), revert_casts())


CONFORMERS = {
    "pharmacies": conform_pharmacies,
    "claims": conform_claims,
    "reverts": conform_reverts,
}


def annotate(raw: DataFrame, dataset: str) -> DataFrame:
    """All rows of a raw table with their typed values, ``file`` and
    ``bad_columns`` (empty for a valid row). One projection, no shuffle."""
    values = VALUE_RULES[dataset]()
    return raw.select(
        *[v.alias(name) for name, v in values.items()],
        F.col("file"),
        bad_columns(values).alias("bad_columns"),
    )


def rejected(raw: DataFrame, dataset: str) -> DataFrame:
    """Invalid rows of one dataset: dataset, file, record_id, bad_columns."""
    values = VALUE_RULES[dataset]()
    return raw.where(~all_valid(values)).select(
        F.lit(dataset).alias("dataset"),
        F.col("file"),
        F.col(RECORD_ID_COLUMN[dataset]).alias("record_id"),
        bad_columns(values).alias("bad_columns"),
    )


def rejected_rows(pharmacies: DataFrame, claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """Every rejected input row of the three raw tables, one report."""
    return (
        rejected(pharmacies, "pharmacies")
        .unionByName(rejected(claims, "claims"))
        .unionByName(rejected(reverts, "reverts"))
    )


def _field_errors(raw: DataFrame, dataset: str) -> DataFrame:
    values = VALUE_RULES[dataset]()
    aggs = []
    for name, typed in values.items():
        if dataset == "pharmacies":
            null_cond = is_null_token(name)
            bad_cond = F.lit(False)
        else:
            null_cond = F.col(name).isNull()
            bad_cond = F.col(name).isNotNull() & typed.isNull()
        aggs.append(F.count_if(null_cond).alias(f"{name}__null"))
        aggs.append(F.count_if(bad_cond).alias(f"{name}__bad"))
    one_row = raw.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__null`, `{n}__bad`" for n in values)
    return one_row.selectExpr(
        f"'{dataset}' AS dataset",
        f"stack({len(values)}, {stack}) AS (column_name, null_values, malformed_values)",
    )


def field_error_counts(pharmacies: DataFrame, claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """Null and malformed value counts for each of the 11 declared columns.
    One single-row aggregate per table (partial counts per partition, merged
    once), turned into rows with ``stack``."""
    return (
        _field_errors(pharmacies, "pharmacies")
        .unionByName(_field_errors(claims, "claims"))
        .unionByName(_field_errors(reverts, "reverts"))
    )


def with_verdict(per_dataset: DataFrame) -> DataFrame:
    """Add ``all_ok`` to a small per-dataset report: every row true when ok
    holds for all. The report has one row per dataset (three), so it is folded
    into one array, checked with ``forall`` and unfolded again."""
    fields = per_dataset.columns
    folded = per_dataset.agg(F.collect_list(F.struct(*fields)).alias("r"))
    return folded.select(
        F.inline(
            F.transform(
                "r",
                lambda x: F.struct(
                    *[x[f].alias(f) for f in fields],
                    F.forall("r", lambda y: y["ok"]).alias("all_ok"),
                ),
            )
        )
    )


def dataset_validation(pharmacies: DataFrame, claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """Per dataset: total, valid and rejected rows, ok when some row is valid,
    and the overall verdict ``all_ok``. Always three rows."""
    parts = []
    for name, raw in (("pharmacies", pharmacies), ("claims", claims), ("reverts", reverts)):
        valid = all_valid(VALUE_RULES[name]())
        parts.append(
            raw.agg(
                F.count(F.lit(1)).alias("total_rows"),
                F.count_if(valid).alias("valid_rows"),
            ).select(F.lit(name).alias("dataset"), "total_rows", "valid_rows")
        )
    report = parts[0].unionByName(parts[1]).unionByName(parts[2])
    report = report.select(
        "dataset",
        "total_rows",
        "valid_rows",
        (F.col("total_rows") - F.col("valid_rows")).alias("rejected_rows"),
        (F.col("valid_rows") > 0).alias("ok"),
    )
    return with_verdict(report)
