"""One function per report, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder with the raw tables (see
:mod:`rxledger.sources.tables`). Every function reads the raw tables,
validates them and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxledger.operators import audits, conform, matching, metrics, ranking, sketches
from rxledger.sources.tables import RawTables, read_landing_files, read_valid


# --- validation --------------------------------------------------------------


def conformed_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid claim rows, typed, with their file."""
    return RawTables.read(spark, tables_dir).conformed().claims


def conformed_reverts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid revert rows, typed, with their file."""
    return RawTables.read(spark, tables_dir).conformed().reverts


def conformed_pharmacies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid roster lines, with their file."""
    return RawTables.read(spark, tables_dir).conformed().pharmacies


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected input row with dataset, file, record id and bad columns."""
    raw = RawTables.read(spark, tables_dir)
    return conform.rejected_rows(raw.pharmacies, raw.claims, raw.reverts)


def field_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and malformed values per declared column."""
    raw = RawTables.read(spark, tables_dir)
    return conform.field_error_counts(raw.pharmacies, raw.claims, raw.reverts)


def dataset_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, valid and rejected rows per dataset and the overall verdict."""
    raw = RawTables.read(spark, tables_dir)
    return conform.dataset_validation(raw.pharmacies, raw.claims, raw.reverts)


# --- claim metrics -----------------------------------------------------------


def claim_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fills, total price, mean unit price and reverts per (npi, ndc)."""
    v = read_valid(spark, tables_dir)
    return metrics.claim_metrics(v.claims, v.reverts)


def metrics_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five claim-metric rows in (npi, ndc) order (a top-k, no full sort)."""
    return claim_metrics(spark, tables_dir).orderBy("npi", "ndc").limit(5)


def claim_unit_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit price of every valid claim."""
    return metrics.claim_unit_prices(read_valid(spark, tables_dir).claims)


def claim_revert_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid claims beside the valid reverts naming them."""
    v = read_valid(spark, tables_dir)
    return matching.claim_revert_matches(v.claims, v.reverts)


def revert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched reverts per (npi, ndc)."""
    v = read_valid(spark, tables_dir)
    return metrics.revert_counts(v.claims, v.reverts)


def claim_metrics_legacy_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim metrics on legacy identifiers (leading zeros dropped)."""
    v = read_valid(spark, tables_dir)
    return metrics.claim_metrics_legacy_keys(v.claims, v.reverts)


def known_pharmacy_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim metrics over claims of roster pharmacies only."""
    v = read_valid(spark, tables_dir)
    return metrics.known_pharmacy_metrics(v.claims, v.reverts, v.pharmacies)


def net_claim_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim metrics after removing reverted claims."""
    v = read_valid(spark, tables_dir)
    return metrics.net_claim_metrics(v.claims, v.reverts)


def drug_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim metrics and pharmacy count per drug."""
    v = read_valid(spark, tables_dir)
    return metrics.drug_metrics(v.claims, v.reverts)


def pharmacy_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pharmacy: fills, drugs, total price, reverts and roster membership."""
    v = read_valid(spark, tables_dir)
    return metrics.pharmacy_metrics(v.claims, v.reverts, v.pharmacies)


def chain_drug_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim metrics per (chain, ndc)."""
    v = read_valid(spark, tables_dir)
    return metrics.chain_drug_metrics(v.claims, v.reverts, v.pharmacies)


# --- chains, pharmacies and quantities ----------------------------------------


def claims_with_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid claims with the chain of each roster line of their pharmacy."""
    v = read_valid(spark, tables_dir)
    return matching.claims_with_chain(v.claims, v.pharmacies)


def chain_unit_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean unit price per (ndc, chain)."""
    v = read_valid(spark, tables_dir)
    return ranking.chain_unit_prices(v.claims, v.pharmacies)


def top_chains_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two cheapest chains per drug, one row per rank."""
    v = read_valid(spark, tables_dir)
    return ranking.top_chains_ranked(v.claims, v.pharmacies)


def all_chains_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every chain per drug, ranked by mean unit price."""
    v = read_valid(spark, tables_dir)
    return ranking.all_chains_ranked(v.claims, v.pharmacies)


def top_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two cheapest chains per drug, as a list per drug."""
    v = read_valid(spark, tables_dir)
    return ranking.top_chains(v.claims, v.pharmacies)


def net_top_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top chains over claims that were not reverted."""
    v = read_valid(spark, tables_dir)
    return ranking.top_chains(matching.unreverted_claims(v.claims, v.reverts), v.pharmacies)


def cheapest_pharmacies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two pharmacies with the lowest mean unit price per drug."""
    return ranking.cheapest_pharmacies(read_valid(spark, tables_dir).claims)


def quantity_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each drug's quantities with claim counts and rank."""
    return ranking.quantity_ranking(read_valid(spark, tables_dir).claims)


def common_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each drug's quantities, most frequent first."""
    return ranking.common_quantities(read_valid(spark, tables_dir).claims)


def common_quantities_top5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each drug's five most prescribed quantities."""
    return ranking.common_quantities(read_valid(spark, tables_dir).claims, limit=5)


def net_common_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Common quantities over claims that were not reverted."""
    v = read_valid(spark, tables_dir)
    return ranking.common_quantities(matching.unreverted_claims(v.claims, v.reverts))


def known_pharmacy_common_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Common quantities over claims of roster pharmacies."""
    v = read_valid(spark, tables_dir)
    return ranking.common_quantities(matching.known_claims(v.claims, v.pharmacies))


def unit_price_by_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean unit price per (ndc, quantity)."""
    return ranking.unit_price_by_quantity(read_valid(spark, tables_dir).claims)


# --- audits ------------------------------------------------------------------


def reverted_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reverted claim ids with revert count and first/last revert time."""
    v = read_valid(spark, tables_dir)
    return audits.reverted_claims(v.claims, v.reverts)


def unknown_pharmacy_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim pharmacies missing from the roster, with their volume."""
    v = read_valid(spark, tables_dir)
    return audits.unknown_pharmacy_claims(v.claims, v.pharmacies)


def orphan_reverts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reverts naming no valid claim, rejected or never received."""
    raw = RawTables.read(spark, tables_dir)
    return audits.orphan_reverts(raw.claims, raw.conformed().reverts)


def duplicate_claim_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim ids received more than once."""
    return audits.duplicate_claim_ids(RawTables.read(spark, tables_dir).claims)


def duplicate_revert_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revert ids received more than once."""
    return audits.duplicate_revert_ids(RawTables.read(spark, tables_dir).reverts)


def pharmacy_chain_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster pharmacies listed under more than one chain."""
    return audits.pharmacy_chain_conflicts(read_valid(spark, tables_dir).pharmacies)


def reverts_before_claim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched reverts stamped before their claim."""
    v = read_valid(spark, tables_dir)
    return audits.reverts_before_claim(v.claims, v.reverts)


def legacy_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes that would merge in the legacy identifier form."""
    v = read_valid(spark, tables_dir)
    return audits.legacy_key_collisions(v.claims, v.pharmacies)


# --- bounded-memory summaries ------------------------------------------------


def approx_top_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most prescribed quantity per drug."""
    return sketches.approx_top_quantity(read_valid(spark, tables_dir).claims)


def approx_quantity_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent quantities per drug with counts."""
    return sketches.approx_quantity_frequencies(read_valid(spark, tables_dir).claims)


def approx_drug_pharmacy_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct pharmacies per drug."""
    return sketches.approx_drug_pharmacy_counts(read_valid(spark, tables_dir).claims)


# --- landing folder ----------------------------------------------------------


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landing_files(spark, tables_dir)


# --- trends, revert rates and further audits ------------------------------------


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pharmacy and drug pairs with claims delivered late, with the delay."""
    return audits.late_deliveries(read_valid(spark, tables_dir).claims)


def monthly_drug_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim metrics per drug and calendar month."""
    v = read_valid(spark, tables_dir)
    return metrics.monthly_drug_metrics(v.claims, v.reverts)


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims priced far from their drug's median unit price."""
    return audits.price_outliers(read_valid(spark, tables_dir).claims)


def chain_revert_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fills, matched reverts and revert rate per chain."""
    v = read_valid(spark, tables_dir)
    return metrics.chain_revert_rates(v.claims, v.reverts, v.pharmacies)
