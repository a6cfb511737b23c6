"""Command line: ``spark-submit -m rxledger <command>`` or ``python -m rxledger``.

Commands read either a folder of raw input files (``--input``: pharmacies/*.csv,
claims/*.json, reverts/*.json) or a folder of raw Parquet tables
(``--tables``), and write JSON records under ``--output``:

* ``validate``  - valid rows per dataset; exit status 1 when a dataset has none
* ``metrics``   - claim metrics per pharmacy and drug
* ``recommend`` - the two cheapest chains per drug
* ``common``    - each drug's quantities by frequency
* ``run``       - all three outputs from one validated load. Instead of ``--input``,
  ``--pharmacies``, ``--claims`` and ``--reverts`` may each list any folders; then only
  claims of roster pharmacies count
* ``conform``   - (``--tables`` only) typed valid rows and rejected rows as
  received, one table per dataset partitioned by status
* ``stream-metrics`` - (``--claims`` and ``--reverts`` folders that Parquet
  files land in) process what has landed since the last run, keeping state
  under ``--state``, and write the current metrics under ``--output``; run it
  on a schedule
"""

from __future__ import annotations

import argparse
import os
import sys

from rxledger.layouts import DATASETS
from rxledger.operators import conform
from rxledger.plans import jobs
from rxledger.session import build_session
from rxledger.sources import landing
from rxledger.sources.sinks import METRICS_FOLDER, write_json_records
from rxledger.sources.tables import RawTables
from rxledger.streaming.jobs import claim_metrics_stream


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="rxledger", description="Pharmacy claims analytics on Spark.")
    p.add_argument(
        "command", choices=["validate", "metrics", "recommend", "common", "run", "conform", "stream-metrics"]
    )
    src = p.add_mutually_exclusive_group()
    src.add_argument("--input", help="folder of raw input files (pharmacies/, claims/, reverts/)")
    src.add_argument("--tables", help="folder of raw Parquet tables")
    p.add_argument("--pharmacies", nargs="+", help="run: folders of roster CSV files")
    p.add_argument("--claims", nargs="+", help="run: folders of claim JSON files; stream-metrics: folder that raw claim Parquet files land in")
    p.add_argument("--reverts", nargs="+", help="run: folders of revert JSON files; stream-metrics: folder that raw revert Parquet files land in")
    p.add_argument("--state", help="stream-metrics: folder for stream checkpoints and deltas")
    p.add_argument("--output", default="output", help="output root for JSON records")
    return p


def _stream_metrics(spark, args) -> int:
    if not (args.claims and args.reverts and args.state):
        print("stream-metrics needs --claims, --reverts and --state", file=sys.stderr)
        return 2
    result = claim_metrics_stream(spark, args.claims[0], args.reverts[0], args.state)
    rows = write_json_records(result, os.path.join(args.output, METRICS_FOLDER), order_by=["npi", "ndc"])
    print(f"stream-metrics: {rows} records written under {args.output}")
    return 0


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session()
    if args.command == "stream-metrics":
        return _stream_metrics(spark, args)
    if args.command == "run" and args.pharmacies and args.claims and args.reverts:
        files = landing.read_folders(spark, {d: getattr(args, d) for d in DATASETS})
        print(f"run: metrics of {jobs.run_folders(spark, files, args.output).count()} pharmacies and drugs under {args.output}")
        return 0
    if not (args.input or args.tables):
        print("give --input or --tables", file=sys.stderr)
        return 2
    if args.input:
        if args.command == "conform":
            print("conform reads raw tables: use --tables", file=sys.stderr)
            return 2
        files = landing.read_landing_folder(spark, args.input)
        if args.command == "validate":
            report = landing.landing_validation(files)
        elif args.command == "run":
            jobs.run_landing(spark, files, args.output).show(truncate=False)
            return 0
        else:
            tables = landing.landing_tables(files)
    else:
        if args.command == "conform":
            jobs.write_conformed(spark, args.tables, args.output)
            print(f"conformed tables written under {args.output}")
            return 0
        raw = RawTables.read(spark, args.tables)
        if args.command == "validate":
            report = conform.dataset_validation(raw.pharmacies, raw.claims, raw.reverts)
        elif args.command == "run":
            jobs.run_all(spark, args.tables, args.output).show(truncate=False)
            return 0
        else:
            tables = raw.conformed()
    if args.command == "validate":
        rows = report.collect()
        for r in rows:
            print(f"{r['dataset']}: {r['valid_rows']} valid rows")
        return 0 if rows and rows[0]["all_ok"] else 1
    writer = {"metrics": jobs.write_metrics, "recommend": jobs.write_top_chains, "common": jobs.write_common_quantities}
    print(f"{args.command}: {writer[args.command](tables, args.output)} records written under {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
