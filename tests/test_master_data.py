"""The roster, the ledger and earlier states of it, on rows made up for the tests."""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rxledger.layouts import RAW_LAYOUTS
from rxledger.operators import ledger, roster
from rxledger.operators.conform import conform_claims, conform_reverts
from rxledger.plans import master_data
from rxledger.sources.tables import read_valid
from tests.compare import diff, spark_rows

ACCENTS = "Élodie Santé"
APART = unicodedata.normalize("NFD", ACCENTS)


def pharmacies(spark, rows):
    return spark.createDataFrame(rows, "chain string, npi string, file string").repartition(3)


def test_spellings_of_a_chain_are_merged(spark):
    rows = [(ACCENTS, f"000000000{i}", "f1") for i in range(3)]
    rows += [(APART, "0000000005", "f1"), (ACCENTS.upper(), " 6 ", "f1"), (ACCENTS + "  ", "7", "f1"), ("Elodie Sante", "8", "f1")]
    found = {r.npi[-1]: r.chain for r in roster.master_roster(pharmacies(spark, rows)).collect()}
    assert found == dict.fromkeys("0125", ACCENTS) | {"6": ACCENTS, "7": ACCENTS, "8": "Elodie Sante"}


def test_equally_frequent_spellings_go_by_code_point(spark):
    """The decomposed name starts with a plain E, which comes before É."""
    rows = [(ACCENTS, "1", "f"), (APART, "2", "f"), ("acme", "3", "f"), ("Acme", "4", "f")]
    assert {r.chain for r in roster.master_roster(pharmacies(spark, rows)).collect()} == {APART, "Acme"}


def test_the_latest_file_names_the_chain(spark):
    rows = [("Old", "1", "2024-01")] * 5 + [("New", "0000000001", "2024-02"), ("Alt", "1 ", "2024-02")]
    rows += [("B", "x", "2024-02"), ("A", "x", "2024-02"), ("B ", "x", "2024-02"), ("B", "y", "2024-01")]
    found = roster.master_roster(pharmacies(spark, rows)).collect()
    assert {tuple(r) for r in found} == {("0000000001", "Alt", "2024-02"), ("x", "B", "2024-02"), ("y", "B", "2024-01")}


def test_chain_history_follows_the_monthly_rosters(spark):
    def listed(chain, month, times=1):
        return [(chain, "1", f"pharmacies/roster-{month}.csv")] * times

    rows = [*listed("Old", "2024-01"), *listed("old ", "2024-02"), *listed("New", "2024-04", 2), *listed("Alt", "2024-04"), *listed("Old", "2024-06")]
    rows += [*listed("Old", "2024-13", 9), ("Old", "1", "late.csv"), ("Old", "2", "late.csv")]
    found = roster.chain_history(pharmacies(spark, rows)).orderBy("since").collect()
    assert [(r.npi, r.chain, str(r.since), str(r.until)) for r in found] == [
        ("0000000001", "Old", "2024-01-01", "2024-04-01"), ("0000000001", "New", "2024-04-01", "2024-06-01"), ("0000000001", "Old", "2024-06-01", "None")
    ]


def test_claims_go_to_the_chain_of_their_day(spark, sf0001, scratch):
    found = master_data.chain_at_fill(spark, sf0001, scratch).collect()
    current = {r.id: r for r in master_data.claim_ledger(spark, sf0001, scratch).collect()}
    months = defaultdict(lambda: defaultdict(Counter))
    for r in roster.named_lines(read_valid(spark, sf0001).pharmacies).collect():
        month = re.search(r"roster-(\d{4}-\d{2})\.csv$", r.file)
        if month:
            months[r.npi][month[1]][r.chain] += r.rows
    assert len(found) == len(current) and len({r.id for r in found}) == len(found)
    for r in found:
        own = months.get(r.npi, {})
        day = max((m for m in own if m <= str(r.timestamp)[:7]), default=min(own, default=None))
        want = min(own[day], key=lambda c: (-own[day][c], c)) if day else None
        assert (r.chain, r.current_chain, r.npi, r.timestamp) == (want, current[r.id].chain, current[r.id].npi, current[r.id].timestamp)


def test_a_claim_keeps_its_chain_when_the_pharmacy_is_sold(spark):
    history = spark.sql("""select * from values ('1', 'Old', date'2024-02-01', date'2024-04-01'), ('1', 'New', date'2024-04-01', null),
        ('2', 'Other', date'2024-01-01', null) as h(npi, chain, since, until)""")
    days = {"2024-01-05 10:00:00": "Old", "2024-03-31 23:59:59": "Old", "2024-04-01 00:00:00": "New", "2025-01-01 00:00:00": "New"}
    claims = [(day, npi, "New", day) for day in days for npi in ("1", "3")]
    claims = spark.createDataFrame(claims, "id string, npi string, chain string, day string").withColumn("timestamp", F.col("day").cast("timestamp_ntz"))
    found = {(r.id, r.npi): (r.chain, r.current_chain) for r in ledger.chain_at_fill(claims, history).collect()}
    assert found == {(day, "1"): (chain, "New") for day, chain in days.items()} | {(day, "3"): (None, "New") for day in days}


def changed(df, expression: str, column: str):
    return df.withColumn(column, F.expr(expression))


def test_repeats_and_the_case_of_ids_change_nothing(spark, sf0001):
    valid = read_valid(spark, sf0001)
    chains = roster.master_roster(valid.pharmacies)
    plain = spark_rows(ledger.claim_ledger(valid.claims, valid.reverts, chains))
    claims = valid.claims.union(changed(valid.claims, "if(hash(price) % 2 = 0, upper(id), id)", "id")).repartition(5)
    reverts = changed(valid.reverts, "upper(claim_id)", "claim_id").union(valid.reverts)
    assert plain and not diff(spark_rows(ledger.claim_ledger(claims, reverts, chains)), plain)


def test_the_ledger_is_a_typed_table(spark, sf0001, scratch):
    rows = master_data.claim_ledger(spark, sf0001, scratch)
    stored = spark.read.parquet(os.path.join(scratch, "claim_ledger"))
    assert dict(stored.dtypes) == dict(rows.dtypes) and dict(rows.dtypes)["reverted_at"] == "timestamp_ntz"
    assert not diff(spark_rows(stored), spark_rows(rows))


def test_the_last_restatement_is_the_ledger(spark, sf0001):
    rows = master_data.monthly_restatements(spark, sf0001).collect()
    last = max(r.as_of for r in rows)
    assert sum(r.claims for r in rows if r.as_of == last) == master_data.claim_ledger(spark, sf0001).count()


@pytest.mark.parametrize("reverts", [[], [("r", "A", "2024-01-20 00:00:00", "reverts/2024-03-02/r.json")]], ids=["kept", "reverted"])
def test_a_correction_moves_a_claim(spark, reverts):
    """Filed in January, corrected in March to February; a file that sorts first comes last."""
    rows = [
        ("a", "1", "2", "10", "1", "2024-01-05 00:00:00", "claims/2024-01-06/b.json"),
        ("A", "1", "2", "12", "1", "2024-02-05 00:00:00", "claims/2024-03-06/c.json"),
        ("a", "1", "2", "99", "1", "2024-01-05 00:00:00", "claims-late/2024-04-01/a.json"),
    ]
    claims = conform_claims(spark.createDataFrame(rows, RAW_LAYOUTS["claims"]))
    named = conform_reverts(spark.createDataFrame(reverts, RAW_LAYOUTS["reverts"]))
    first = 2024 * 12
    found = ledger.monthly_restatements(claims, named, first, first + 3).collect()
    got = sorted((r.as_of.month, r.month.month, r.claims, r.reverted, r.net_price) for r in found)
    gone = int(bool(reverts))
    after = (2, 1, gone, 0.0 if gone else 12.0)
    assert got == [(1, 1, 1, 0, 10.0), (2, 1, 1, 0, 10.0), (3, *after), (4, *after)]
