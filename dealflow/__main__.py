"""Run the whole study over a table folder: ``python -m dealflow --tables DIR --out DIR``."""

from __future__ import annotations

import argparse

from dealflow.plans.refresh import full_analysis_run
from dealflow.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(description="Build the deal ledger and publish every report.")
    parser.add_argument("--tables", required=True, help="folder with one Parquet table per raw table")
    parser.add_argument("--out", required=True, help="folder to write the ledger, reports and exports to")
    parser.add_argument("--master", help="Spark master; by default the one that spark-submit or the cluster sets")
    args = parser.parse_args()
    spark = build_session(args.master)
    full_analysis_run(spark, args.tables, out=args.out).show(truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
