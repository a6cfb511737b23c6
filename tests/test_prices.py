"""Price levels against a dense solver, and quotes, on claims made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxledger.operators import price_levels, quotes
from rxledger.plans import master_data

LEDGER = "id string, npi string, ndc string, chain string, price double, quantity double, timestamp timestamp_ntz, reverted_at timestamp_ntz"


def ledger_of(spark, rows):
    """A ledger of (npi, ndc, price, quantity, date) rows that were never reverted."""
    made = [(str(i), npi, ndc, None, float(p), float(q), day) for i, (npi, ndc, p, q, day) in enumerate(rows)]
    days = spark.createDataFrame(made, "id string, npi string, ndc string, chain string, price double, quantity double, day string")
    return days.select("id", "npi", "ndc", "chain", "price", "quantity", F.col("day").cast("timestamp_ntz").alias("timestamp"), F.lit(None).cast("timestamp_ntz").alias("reverted_at"))


def made_up_claims() -> list[tuple]:
    """Two markets that share no drug, a pharmacy on its own, and a long chain in which
    each pharmacy shares a drug only with the next."""
    rng = np.random.default_rng(4)
    rows = []
    for market, (pharmacies, drugs) in enumerate([(12, 8), (5, 3)]):
        for _ in range(25 * pharmacies):
            i, k = rng.integers(pharmacies), rng.integers(drugs)
            rows.append((f"m{market}-{i:02}", f"d{market}-{k}", (i + 3) * 2.0**k * rng.lognormal(sigma=0.3) * 30, 30, "2024-01-01"))
    rows.append(("alone", "d-alone", 77, 7, "2024-01-01"))
    for i in range(40):
        rows += [(f"z{i:02}", f"dz{k:02}", (i % 5 + 1) * (k + 1), 1, "2024-01-01") for k in (i, i + 1)]
    return rows


def dense_levels(rows: list[tuple]) -> dict[str, float]:
    found = {}
    for start in ("m0", "m1", "a", "z"):
        own = [r for r in rows if r[0].startswith(start)]
        npis, ndcs = sorted({r[0] for r in own}), sorted({r[1] for r in own})
        design = np.zeros((len(own), len(npis) + len(ndcs)))
        for row, (npi, ndc, *_) in enumerate(own):
            design[row, npis.index(npi)] = design[row, len(npis) + ndcs.index(ndc)] = 1
        effects = np.linalg.lstsq(design, np.log([r[2] / r[3] for r in own]), rcond=None)[0][: len(npis)]
        effects -= (design[:, : len(npis)] @ effects).mean()
        found |= {npi: float(np.exp(e)) for npi, e in zip(npis, effects, strict=True)}
    return found


def levels(df) -> dict[str, float]:
    return {r.npi: r.price_level for r in price_levels.pharmacy_price_levels(df).collect()}


def test_levels_equal_a_dense_solver(spark):
    rows = made_up_claims()
    table = ledger_of(spark, rows).repartition(4)
    found = price_levels.pharmacy_price_levels(table).collect()
    assert {r.npi: r.market for r in found} == {r[0]: {"m0": "m0-00", "m1": "m1-00", "al": "alone", "z0": "z00"}.get(r[0][:2], "z00") for r in rows}
    assert {r.npi: r.price_level for r in found} == pytest.approx(dense_levels(rows), rel=1e-4)
    assert sum(r.fills for r in found) == len(rows)
    assert next(r.price_level for r in found if r.npi == "alone") == pytest.approx(1)


def test_a_dearer_drug_makes_no_pharmacy_dearer(spark):
    rows = made_up_claims()[:360]
    dearer = [(npi, ndc, p * 50 if ndc == "d0-1" else p, q, day) for npi, ndc, p, q, day in rows]
    assert levels(ledger_of(spark, dearer)) == pytest.approx(levels(ledger_of(spark, rows)), rel=1e-4)


def test_no_usable_claims_no_levels(spark):
    assert levels(ledger_of(spark, [("a", "d", 0, 1, "2024-01-01"), ("a", "d", 5, 0, "2024-01-01")])) == {}


def test_quotes_follow_earlier_claims_only(spark):
    early = [(f"p{i % 4}", f"d{i % 3}", (i % 4 + 1) * 10 * (i % 3 + 1), 10, "2024-01-10") for i in range(240)]
    late = [("p0", "d0", 10, 10, "2024-02-01"), ("p3", "d2", 120, 10, "2024-02-02"), ("p3", "d2", 9e9, 10, "2024-02-02"), ("new", "d0", 1, 10, "2024-02-03"), ("p0", "new", 1, 1, "2024-02-29")]
    found = {int(r.id) - len(early): r for r in quotes.price_quotes(ledger_of(spark, early + late)).collect()}
    assert sorted(found) == [0, 1, 2, 3, 4]
    assert found[0].quoted_price == pytest.approx(10, rel=0.1) and found[1].quoted_price == pytest.approx(120, rel=0.1)
    assert found[1].quoted_price == found[2].quoted_price
    assert found[3].quoted_price > 0 and found[4].quoted_price is None
    assert quotes.price_quotes(ledger_of(spark, [])).collect() == []


def test_quotes_beat_the_plain_mean(spark, sf001):
    ledger = master_data.claim_ledger(spark, sf001).where("reverted_at is null and price > 0 and quantity > 0")
    found = master_data.price_quotes(spark, sf001)
    plain = ledger.where("timestamp < '2024-12-01'").groupBy("ndc").agg(F.avg(F.col("price") / F.col("quantity")).alias("unit"))
    off, plain_off = (F.median(F.abs(q - F.col("price")) / F.col("price")) for q in (F.col("quoted_price"), F.col("unit") * F.col("quantity")))
    own, simple, n = found.join(plain, "ndc").agg(off, plain_off, F.count("quoted_price")).first()
    assert n > 100 and own < 0.1 and own < simple
