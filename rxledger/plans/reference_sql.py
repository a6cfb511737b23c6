"""Reference SQL for the reports, in DuckDB's dialect, over views named
``pharmacies``, ``claims`` and ``reverts`` (the raw tables).

Each constant states what one report returns, written independently of the
Spark code, and the test suite compares the two. Rounding uses the
spellings that match the engine's rules exactly: ``round_even(x * 100, 0) /
100`` for metrics and ``printf('%.2f', x)`` for ranked prices.
"""

from __future__ import annotations

_NUMBER = r"'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"
_TIMESTAMP = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?'"
_NULL_TOKENS = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)


def _num(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, {_NUMBER}) AND isfinite(TRY_CAST({c} AS DOUBLE)) "
        f"THEN TRY_CAST({c} AS DOUBLE) END"
    )


def _ts(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_TIMESTAMP}) THEN TRY_CAST({c} AS TIMESTAMP) END"


_TYPED = f"""
typed_claims AS (
  SELECT id, npi, ndc, {_num('price')} AS price, {_num('quantity')} AS quantity,
         {_ts('timestamp')} AS ts, file,
         price AS raw_price, quantity AS raw_quantity, timestamp AS raw_ts
  FROM claims
),
vc AS (
  SELECT id, npi, ndc, price, quantity, ts, file,
         CASE WHEN quantity <> 0 THEN price / quantity
              WHEN price > 0 THEN 'inf'::DOUBLE
              WHEN price < 0 THEN '-inf'::DOUBLE END AS unit_price
  FROM typed_claims
  WHERE id IS NOT NULL AND npi IS NOT NULL AND ndc IS NOT NULL
    AND price IS NOT NULL AND quantity IS NOT NULL AND ts IS NOT NULL
),
typed_reverts AS (
  SELECT id, claim_id, {_ts('timestamp')} AS ts, file, timestamp AS raw_ts FROM reverts
),
vr AS (
  SELECT id, claim_id, ts, file FROM typed_reverts
  WHERE id IS NOT NULL AND claim_id IS NOT NULL AND ts IS NOT NULL
),
vp AS (
  SELECT chain, npi, file FROM pharmacies
  WHERE chain IS NOT NULL AND npi IS NOT NULL
    AND chain NOT IN ({_NULL_TOKENS}) AND npi NOT IN ({_NULL_TOKENS})
),
rc AS (SELECT claim_id, count(*) AS n FROM vr GROUP BY claim_id)
"""

_WITH = "WITH " + _TYPED


def _metrics(source: str, keys: str) -> str:
    return f"""
SELECT {keys}, count(*)::BIGINT AS fills,
       round_even(sum(price) * 100, 0) / 100 AS total_price,
       round_even(avg(unit_price) * 100, 0) / 100 AS avg_price,
       coalesce(sum(rc.n), 0)::BIGINT AS reverted
FROM {source} c LEFT JOIN rc ON c.id = rc.claim_id
GROUP BY {keys}
"""


_LEGACY = "CASE WHEN regexp_full_match({c}, '[0-9]+') THEN coalesce(nullif(ltrim({c}, '0'), ''), '0') ELSE {c} END"

CONFORMED_CLAIMS_SQL = _WITH + "SELECT id, npi, ndc, price, quantity, ts AS timestamp, file FROM vc"

CONFORMED_REVERTS_SQL = _WITH + "SELECT id, claim_id, ts AS timestamp, file FROM vr"

CONFORMED_PHARMACIES_SQL = _WITH + "SELECT chain, npi, file FROM vp"

CLAIM_UNIT_PRICES_SQL = _WITH + "SELECT id, npi, ndc, price, quantity, unit_price FROM vc"

CLAIM_METRICS_SQL = _WITH + _metrics("vc", "npi, ndc")

METRICS_PREVIEW_SQL = _WITH + _metrics("vc", "npi, ndc") + " ORDER BY npi, ndc LIMIT 5"

CLAIM_METRICS_LEGACY_KEYS_SQL = (
    _WITH
    + ", lk AS (SELECT * REPLACE ("
    + _LEGACY.format(c="npi")
    + " AS npi, "
    + _LEGACY.format(c="ndc")
    + " AS ndc) FROM vc)"
    + _metrics("lk", "npi, ndc")
)

KNOWN_PHARMACY_METRICS_SQL = (
    _WITH + ", kc AS (SELECT * FROM vc WHERE npi IN (SELECT npi FROM vp))" + _metrics("kc", "npi, ndc")
)

NET_CLAIM_METRICS_SQL = (
    _WITH
    + """
SELECT npi, ndc, count(*)::BIGINT AS fills,
       round_even(sum(price) * 100, 0) / 100 AS total_price,
       round_even(avg(unit_price) * 100, 0) / 100 AS avg_price
FROM vc WHERE id NOT IN (SELECT claim_id FROM vr)
GROUP BY npi, ndc
"""
)

REVERT_COUNTS_SQL = (
    _WITH
    + """
SELECT npi, ndc, coalesce(sum(rc.n), 0)::BIGINT AS reverted
FROM vc LEFT JOIN rc ON vc.id = rc.claim_id GROUP BY npi, ndc
"""
)

CLAIM_REVERT_MATCHES_SQL = (
    _WITH
    + """
SELECT c.id, c.npi, c.ndc, r.id AS revert_id, r.ts AS revert_timestamp
FROM vc c LEFT JOIN vr r ON c.id = r.claim_id
"""
)

CLAIMS_WITH_CHAIN_SQL = (
    _WITH + "SELECT c.id, c.npi, c.ndc, c.unit_price, p.chain FROM vc c LEFT JOIN vp p ON c.npi = p.npi"
)

CHAIN_UNIT_PRICES_SQL = (
    _WITH
    + """
SELECT c.ndc, p.chain, count(*)::BIGINT AS claims, avg(c.unit_price) AS avg_unit_price
FROM vc c JOIN vp p ON c.npi = p.npi GROUP BY c.ndc, p.chain
"""
)

_CHAIN_RANK = """
, cp AS (
  SELECT c.ndc, p.chain, avg(c.unit_price) AS avg_unit_price
  FROM {claims} c JOIN vp p ON c.npi = p.npi GROUP BY c.ndc, p.chain
),
ranked AS (
  SELECT ndc, chain, avg_unit_price,
         row_number() OVER (PARTITION BY ndc ORDER BY
            CASE WHEN isnan(avg_unit_price) THEN NULL ELSE avg_unit_price END ASC NULLS LAST,
            chain ASC) AS rank
  FROM cp
)
"""

ALL_CHAINS_RANKED_SQL = (
    _WITH + _CHAIN_RANK.format(claims="vc") + "SELECT ndc, rank::INT AS rank, chain, avg_unit_price FROM ranked"
)

TOP_CHAINS_RANKED_SQL = (
    _WITH
    + _CHAIN_RANK.format(claims="vc")
    + """
SELECT ndc, rank::INT AS rank, chain, CAST(printf('%.2f', avg_unit_price) AS DOUBLE) AS avg_price
FROM ranked WHERE rank <= 2
"""
)

_NEST_CHAINS = """
SELECT ndc, list({'name': chain, 'avg_price': CAST(printf('%.2f', avg_unit_price) AS DOUBLE)} ORDER BY rank) AS chain
FROM ranked WHERE rank <= 2 GROUP BY ndc
"""

TOP_CHAINS_SQL = _WITH + _CHAIN_RANK.format(claims="vc") + _NEST_CHAINS

NET_TOP_CHAINS_SQL = (
    _WITH
    + ", nc AS (SELECT * FROM vc WHERE id NOT IN (SELECT claim_id FROM vr))"
    + _CHAIN_RANK.format(claims="nc")
    + _NEST_CHAINS
)

CHEAPEST_PHARMACIES_SQL = (
    _WITH
    + """
, pp AS (SELECT ndc, npi, avg(unit_price) AS a FROM vc GROUP BY ndc, npi),
ranked AS (
  SELECT ndc, npi, a, row_number() OVER (PARTITION BY ndc ORDER BY
      CASE WHEN isnan(a) THEN NULL ELSE a END ASC NULLS LAST, npi ASC) AS rank
  FROM pp
)
SELECT ndc, rank::INT AS rank, npi, CAST(printf('%.2f', a) AS DOUBLE) AS avg_price FROM ranked WHERE rank <= 2
"""
)

_QUANTITY_RANK = """
, qc AS (SELECT ndc, quantity, count(*)::BIGINT AS claims FROM {claims} GROUP BY ndc, quantity),
qr AS (
  SELECT ndc, quantity, claims,
         row_number() OVER (PARTITION BY ndc ORDER BY claims DESC, quantity ASC) AS rank
  FROM qc
)
"""

QUANTITY_RANKING_SQL = (
    _WITH + _QUANTITY_RANK.format(claims="vc") + "SELECT ndc, quantity, claims, rank::INT AS rank FROM qr"
)

_NEST_QUANTITIES = "SELECT ndc, list(quantity ORDER BY rank) AS most_prescribed_quantity FROM qr {where} GROUP BY ndc"

COMMON_QUANTITIES_SQL = _WITH + _QUANTITY_RANK.format(claims="vc") + _NEST_QUANTITIES.format(where="")

COMMON_QUANTITIES_TOP5_SQL = (
    _WITH + _QUANTITY_RANK.format(claims="vc") + _NEST_QUANTITIES.format(where="WHERE rank <= 5")
)

NET_COMMON_QUANTITIES_SQL = (
    _WITH
    + ", nc AS (SELECT * FROM vc WHERE id NOT IN (SELECT claim_id FROM vr))"
    + _QUANTITY_RANK.format(claims="nc")
    + _NEST_QUANTITIES.format(where="")
)

KNOWN_PHARMACY_COMMON_QUANTITIES_SQL = (
    _WITH
    + ", kc AS (SELECT * FROM vc WHERE npi IN (SELECT npi FROM vp))"
    + _QUANTITY_RANK.format(claims="kc")
    + _NEST_QUANTITIES.format(where="")
)

UNIT_PRICE_BY_QUANTITY_SQL = (
    _WITH
    + "SELECT ndc, quantity, count(*)::BIGINT AS claims, avg(unit_price) AS avg_unit_price FROM vc GROUP BY ndc, quantity"
)

DRUG_METRICS_SQL = (
    _WITH
    + """
SELECT ndc, count(*)::BIGINT AS fills,
       round_even(sum(price) * 100, 0) / 100 AS total_price,
       round_even(avg(unit_price) * 100, 0) / 100 AS avg_price,
       coalesce(sum(rc.n), 0)::BIGINT AS reverted,
       count(DISTINCT npi)::BIGINT AS pharmacies
FROM vc LEFT JOIN rc ON vc.id = rc.claim_id GROUP BY ndc
"""
)

PHARMACY_METRICS_SQL = (
    _WITH
    + """
SELECT npi, count(*)::BIGINT AS fills, count(DISTINCT ndc)::BIGINT AS drugs,
       round_even(sum(price) * 100, 0) / 100 AS total_price,
       coalesce(sum(rc.n), 0)::BIGINT AS reverted,
       npi IN (SELECT npi FROM vp) AS known
FROM vc LEFT JOIN rc ON vc.id = rc.claim_id GROUP BY npi
"""
)

CHAIN_DRUG_METRICS_SQL = (
    _WITH
    + """
SELECT p.chain, c.ndc, count(*)::BIGINT AS fills,
       round_even(sum(c.price) * 100, 0) / 100 AS total_price,
       round_even(avg(c.unit_price) * 100, 0) / 100 AS avg_price,
       coalesce(sum(rc.n), 0)::BIGINT AS reverted
FROM vc c JOIN vp p ON c.npi = p.npi LEFT JOIN rc ON c.id = rc.claim_id
GROUP BY p.chain, c.ndc
"""
)

REVERTED_CLAIMS_SQL = (
    _WITH
    + """
SELECT claim_id AS id, count(*)::BIGINT AS reverts, min(ts) AS first_reverted_at, max(ts) AS last_reverted_at
FROM vr WHERE claim_id IN (SELECT id FROM vc) GROUP BY claim_id
"""
)

UNKNOWN_PHARMACY_CLAIMS_SQL = (
    _WITH
    + """
SELECT npi, count(*)::BIGINT AS claims, count(DISTINCT ndc)::BIGINT AS drugs
FROM vc WHERE npi NOT IN (SELECT npi FROM vp) GROUP BY npi
"""
)

ORPHAN_REVERTS_SQL = (
    _WITH
    + """
SELECT id, claim_id, ts AS timestamp,
       CASE WHEN claim_id IN (SELECT id FROM claims WHERE id IS NOT NULL) THEN 'rejected' ELSE 'absent' END
         AS claim_state
FROM vr WHERE claim_id NOT IN (SELECT id FROM vc)
"""
)

DUPLICATE_CLAIM_IDS_SQL = """
SELECT id, count(*)::BIGINT AS rows,
       count(DISTINCT (npi, ndc, price, quantity, timestamp))::BIGINT AS versions,
       count(DISTINCT file)::BIGINT AS files
FROM claims WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""

DUPLICATE_REVERT_IDS_SQL = """
SELECT id, count(*)::BIGINT AS rows, count(DISTINCT claim_id)::BIGINT AS claim_ids,
       count(DISTINCT file)::BIGINT AS files
FROM reverts WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""

PHARMACY_CHAIN_CONFLICTS_SQL = (
    _WITH
    + """
SELECT npi, list(DISTINCT chain ORDER BY chain) AS chains
FROM vp GROUP BY npi HAVING count(DISTINCT chain) >= 2
"""
)

REVERTS_BEFORE_CLAIM_SQL = (
    _WITH
    + """
SELECT c.id AS claim_id, r.id AS revert_id, c.ts AS claim_timestamp, r.ts AS revert_timestamp
FROM vc c JOIN vr r ON c.id = r.claim_id WHERE r.ts < c.ts
"""
)

LEGACY_KEY_COLLISIONS_SQL = (
    _WITH
    + """
, w AS (
  SELECT DISTINCT 'npi' AS kind, npi AS v FROM vc
  UNION SELECT 'npi', npi FROM vp
  UNION SELECT 'ndc', ndc FROM vc
)
SELECT kind, """
    + _LEGACY.format(c="v")
    + """ AS legacy_value, list(v ORDER BY v) AS written
FROM w GROUP BY ALL HAVING count(*) >= 2
"""
)

DATASET_VALIDATION_SQL = (
    _WITH
    + """
, per AS (
  SELECT 'pharmacies' AS dataset, (SELECT count(*) FROM pharmacies) AS total_rows, (SELECT count(*) FROM vp) AS valid_rows
  UNION ALL SELECT 'claims', (SELECT count(*) FROM claims), (SELECT count(*) FROM vc)
  UNION ALL SELECT 'reverts', (SELECT count(*) FROM reverts), (SELECT count(*) FROM vr)
)
SELECT dataset, total_rows::BIGINT AS total_rows, valid_rows::BIGINT AS valid_rows,
       (total_rows - valid_rows)::BIGINT AS rejected_rows, valid_rows > 0 AS ok,
       (SELECT bool_and(valid_rows > 0) FROM per) AS all_ok
FROM per
"""
)

REJECTED_ROWS_SQL = (
    _WITH
    + """
SELECT 'pharmacies' AS dataset, file, npi AS record_id,
       list_filter([CASE WHEN chain IS NULL OR chain IN ("""
    + _NULL_TOKENS
    + """) THEN 'chain' END,
                    CASE WHEN npi IS NULL OR npi IN ("""
    + _NULL_TOKENS
    + """) THEN 'npi' END], lambda x: x IS NOT NULL) AS bad_columns
FROM pharmacies
WHERE chain IS NULL OR npi IS NULL OR chain IN ("""
    + _NULL_TOKENS
    + ") OR npi IN ("
    + _NULL_TOKENS
    + """)
UNION ALL
SELECT 'claims', file, id,
       list_filter([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN npi IS NULL THEN 'npi' END,
                    CASE WHEN ndc IS NULL THEN 'ndc' END, CASE WHEN price IS NULL THEN 'price' END,
                    CASE WHEN quantity IS NULL THEN 'quantity' END, CASE WHEN ts IS NULL THEN 'timestamp' END],
                   lambda x: x IS NOT NULL)
FROM typed_claims
WHERE id IS NULL OR npi IS NULL OR ndc IS NULL OR price IS NULL OR quantity IS NULL OR ts IS NULL
UNION ALL
SELECT 'reverts', file, id,
       list_filter([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN claim_id IS NULL THEN 'claim_id' END,
                    CASE WHEN ts IS NULL THEN 'timestamp' END], lambda x: x IS NOT NULL)
FROM typed_reverts
WHERE id IS NULL OR claim_id IS NULL OR ts IS NULL
"""
)

FIELD_ERROR_COUNTS_SQL = (
    _WITH
    + """
SELECT 'pharmacies' AS dataset, 'chain' AS column_name,
       count_if(chain IS NULL OR chain IN ("""
    + _NULL_TOKENS
    + """))::BIGINT AS null_values, 0::BIGINT AS malformed_values FROM pharmacies
UNION ALL SELECT 'pharmacies', 'npi', count_if(npi IS NULL OR npi IN ("""
    + _NULL_TOKENS
    + """)), 0 FROM pharmacies
UNION ALL SELECT 'claims', 'id', count_if(id IS NULL), 0 FROM typed_claims
UNION ALL SELECT 'claims', 'npi', count_if(npi IS NULL), 0 FROM typed_claims
UNION ALL SELECT 'claims', 'ndc', count_if(ndc IS NULL), 0 FROM typed_claims
UNION ALL SELECT 'claims', 'price', count_if(raw_price IS NULL), count_if(raw_price IS NOT NULL AND price IS NULL) FROM typed_claims
UNION ALL SELECT 'claims', 'quantity', count_if(raw_quantity IS NULL), count_if(raw_quantity IS NOT NULL AND quantity IS NULL) FROM typed_claims
UNION ALL SELECT 'claims', 'timestamp', count_if(raw_ts IS NULL), count_if(raw_ts IS NOT NULL AND ts IS NULL) FROM typed_claims
UNION ALL SELECT 'reverts', 'id', count_if(id IS NULL), 0 FROM typed_reverts
UNION ALL SELECT 'reverts', 'claim_id', count_if(claim_id IS NULL), 0 FROM typed_reverts
UNION ALL SELECT 'reverts', 'timestamp', count_if(raw_ts IS NULL), count_if(raw_ts IS NOT NULL AND ts IS NULL) FROM typed_reverts
"""
)

FULL_RUN_SQL = (
    _WITH
    + _CHAIN_RANK.format(claims="vc")
    + """
SELECT 'metrics' AS output, (SELECT count(*) FROM (SELECT DISTINCT npi, ndc FROM vc))::BIGINT AS rows
UNION ALL SELECT 'top_chains', (SELECT count(DISTINCT ndc) FROM ranked)::BIGINT
UNION ALL SELECT 'most_prescribed_quantities', (SELECT count(DISTINCT ndc) FROM vc)::BIGINT
"""
)

STREAMING_REVERT_MATCHES_SQL = (
    _WITH
    + """
SELECT c.id, c.npi, c.ndc, r.id AS revert_id, r.ts AS revert_timestamp
FROM vc c JOIN vr r ON c.id = r.claim_id
"""
)

LATE_DELIVERIES_SQL = (
    _WITH
    + """
, d AS (
  SELECT npi, ndc,
         datediff('day', CAST(ts AS DATE),
                  TRY_CAST(regexp_extract(file, '^[^/]+/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE)) AS delay
  FROM vc
)
SELECT npi, ndc, count(*)::BIGINT AS claims, count_if(delay > 1)::BIGINT AS late_claims,
       max(delay)::INT AS max_delay_days
FROM d GROUP BY npi, ndc HAVING count_if(delay > 1) > 0
"""
)

MONTHLY_DRUG_METRICS_SQL = (
    _WITH
    + """
SELECT ndc, strftime(ts, '%Y-%m') AS month, count(*)::BIGINT AS fills,
       round_even(sum(price) * 100, 0) / 100 AS total_price,
       round_even(avg(unit_price) * 100, 0) / 100 AS avg_price,
       coalesce(sum(rc.n), 0)::BIGINT AS reverted
FROM vc LEFT JOIN rc ON vc.id = rc.claim_id
GROUP BY ndc, strftime(ts, '%Y-%m')
"""
)

PRICE_OUTLIERS_SQL = (
    _WITH
    + """
, priced AS (SELECT id, npi, ndc, unit_price FROM vc WHERE isfinite(unit_price) AND unit_price > 0),
med AS (SELECT ndc, quantile_disc(unit_price, 0.5) AS drug_median FROM priced GROUP BY ndc)
SELECT id, npi, ndc, unit_price, drug_median, unit_price / drug_median AS ratio
FROM priced JOIN med USING (ndc)
WHERE unit_price / drug_median > 10 OR unit_price / drug_median < 0.1
"""
)

CHAIN_REVERT_RATES_SQL = (
    _WITH
    + """
SELECT p.chain, count(*)::BIGINT AS fills, coalesce(sum(rc.n), 0)::BIGINT AS reverted,
       coalesce(sum(rc.n), 0) / count(*) AS revert_rate
FROM vc c JOIN vp p ON c.npi = p.npi LEFT JOIN rc ON c.id = rc.claim_id
GROUP BY p.chain
"""
)

# Report name -> SQL stating its exact result.
_STANDARD_NPI = "CASE WHEN regexp_full_match(trim({c}, ' '), '[0-9]{{1,9}}') THEN lpad(trim({c}, ' '), 10, '0') ELSE trim({c}, ' ') END"

_ROSTER = f"""
, spelled AS (
  SELECT chain, nfc_normalize(lower(trim(chain, ' '))) AS k, count(*) AS n FROM vp GROUP BY chain
),
named AS (
  SELECT chain AS spelling, first_value(chain) OVER (PARTITION BY k ORDER BY n DESC, chain) AS name FROM spelled
),
listed AS (
  SELECT {_STANDARD_NPI.format(c='npi')} AS npi, name, file, count(*) AS n
  FROM vp JOIN named ON vp.chain = named.spelling GROUP BY ALL
),
master AS (
  SELECT npi, name AS chain, file FROM listed
  QUALIFY row_number() OVER (PARTITION BY npi ORDER BY file DESC, n DESC, name) = 1
)
"""

MASTER_ROSTER_SQL = _WITH + _ROSTER + "SELECT npi, chain, file FROM master"


_LEDGER = f"""
SELECT c.id, {_STANDARD_NPI.format(c='c.npi')} AS npi, trim(replace(c.ndc, '-', ''), ' ') AS ndc,
       c.price, c.quantity, c.ts AS timestamp, r.ts AS reverted_at
FROM (SELECT * REPLACE (lower(id) AS id) FROM vc
      QUALIFY row_number() OVER (PARTITION BY lower(id)
        ORDER BY file DESC, ts DESC, price DESC, quantity DESC, npi DESC, ndc DESC) = 1) c
LEFT JOIN (SELECT lower(claim_id) AS id, min(ts) AS ts FROM vr GROUP BY 1) r ON c.id = r.id
"""

CLAIM_LEDGER_SQL = (
    _WITH + _ROSTER + f", l AS ({_LEDGER})"
    + "SELECT id, l.npi, ndc, chain, price, quantity, timestamp, reverted_at FROM l LEFT JOIN master ON l.npi = master.npi"
)

# One whole ledger for every month end, though the report itself adds up changes.
MONTHLY_RESTATEMENTS_SQL = (
    _WITH
    + """
, delivered AS (
  SELECT split_part(file, '/', 2)::DATE AS d FROM claims UNION SELECT split_part(file, '/', 2)::DATE FROM reverts
),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(d)), date_trunc('month', max(d)), INTERVAL 1 MONTH))::DATE AS as_of
  FROM delivered
),
versions AS (
  SELECT as_of, lower(id) AS id, price, ts FROM vc, months WHERE split_part(file, '/', 2)::DATE < as_of + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY as_of, lower(id)
    ORDER BY file DESC, ts DESC, price DESC, quantity DESC, npi DESC, ndc DESC) = 1
),
named AS (SELECT lower(claim_id) AS id, min(split_part(file, '/', 2)::DATE) AS since FROM vr GROUP BY 1)
SELECT as_of, date_trunc('month', ts)::DATE AS month, count(*)::BIGINT AS claims,
       count(*) FILTER (since < as_of + INTERVAL 1 MONTH)::BIGINT AS reverted,
       coalesce(sum(price) FILTER (since IS NULL OR since >= as_of + INTERVAL 1 MONTH), 0) AS net_price
FROM versions LEFT JOIN named USING (id) GROUP BY ALL
"""
)

REFERENCE_SQL = {
    "master_roster": MASTER_ROSTER_SQL,
    "claim_ledger": CLAIM_LEDGER_SQL,
    "monthly_restatements": MONTHLY_RESTATEMENTS_SQL,
    "claim_unit_prices": CLAIM_UNIT_PRICES_SQL,
    "metrics_preview": METRICS_PREVIEW_SQL,
    "claim_metrics_legacy_keys": CLAIM_METRICS_LEGACY_KEYS_SQL,
    "known_pharmacy_metrics": KNOWN_PHARMACY_METRICS_SQL,
    "net_claim_metrics": NET_CLAIM_METRICS_SQL,
    "revert_counts": REVERT_COUNTS_SQL,
    "claim_revert_matches": CLAIM_REVERT_MATCHES_SQL,
    "claims_with_chain": CLAIMS_WITH_CHAIN_SQL,
    "chain_unit_prices": CHAIN_UNIT_PRICES_SQL,
    "all_chains_ranked": ALL_CHAINS_RANKED_SQL,
    "top_chains_ranked": TOP_CHAINS_RANKED_SQL,
    "net_top_chains": NET_TOP_CHAINS_SQL,
    "cheapest_pharmacies": CHEAPEST_PHARMACIES_SQL,
    "quantity_ranking": QUANTITY_RANKING_SQL,
    "common_quantities_top5": COMMON_QUANTITIES_TOP5_SQL,
    "net_common_quantities": NET_COMMON_QUANTITIES_SQL,
    "known_pharmacy_common_quantities": KNOWN_PHARMACY_COMMON_QUANTITIES_SQL,
    "unit_price_by_quantity": UNIT_PRICE_BY_QUANTITY_SQL,
    "drug_metrics": DRUG_METRICS_SQL,
    "pharmacy_metrics": PHARMACY_METRICS_SQL,
    "chain_drug_metrics": CHAIN_DRUG_METRICS_SQL,
    "reverted_claims": REVERTED_CLAIMS_SQL,
    "unknown_pharmacy_claims": UNKNOWN_PHARMACY_CLAIMS_SQL,
    "orphan_reverts": ORPHAN_REVERTS_SQL,
    "duplicate_claim_ids": DUPLICATE_CLAIM_IDS_SQL,
    "duplicate_revert_ids": DUPLICATE_REVERT_IDS_SQL,
    "pharmacy_chain_conflicts": PHARMACY_CHAIN_CONFLICTS_SQL,
    "reverts_before_claim": REVERTS_BEFORE_CLAIM_SQL,
    "legacy_key_collisions": LEGACY_KEY_COLLISIONS_SQL,
    "dataset_validation": DATASET_VALIDATION_SQL,
    "field_error_counts": FIELD_ERROR_COUNTS_SQL,
    "incremental_metrics_merge": CLAIM_METRICS_SQL,
    "late_deliveries": LATE_DELIVERIES_SQL,
    "monthly_drug_metrics": MONTHLY_DRUG_METRICS_SQL,
    "price_outliers": PRICE_OUTLIERS_SQL,
    "chain_revert_rates": CHAIN_REVERT_RATES_SQL,
}
