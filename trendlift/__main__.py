"""Command line: ``python -m trendlift <command> ...``.

download_dataset  copy the warehouse mart tables to Parquet (JDBC)
data_preparation  build the author feature table and the derived tables
detect_trends     detect seasonal trends of one label type and store the cohorts
evaluate_trends   score every cohort of a trend folder against a segmentation
"""

from __future__ import annotations

import argparse
import os

from trendlift.session import build_session


def _properties(pairs: list[str], password_env: str | None) -> dict[str, str]:
    props = dict(p.split("=", 1) for p in pairs)
    if password_env:
        props["password"] = os.environ[password_env]
    return props


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="trendlift")
    sub = parser.add_subparsers(dest="command", required=True)

    dl = sub.add_parser("download_dataset", help="copy the mart tables from the warehouse to Parquet")
    dl.add_argument("--url", required=True, help="JDBC URL of the warehouse")
    dl.add_argument("--out", required=True, help="folder for the Parquet copies")
    dl.add_argument("--property", action="append", default=[], help="JDBC option key=value (user, driver...)")
    dl.add_argument("--password-env", help="environment variable holding the password")

    prep = sub.add_parser("data_preparation", help="build the author feature table and derived tables")
    prep.add_argument("--input", required=True, help="folder of the raw tables")
    prep.add_argument("--out", required=True, help="folder for the prepared tables")

    det = sub.add_parser("detect_trends", help="detect seasonal trends and store their cohorts")
    det.add_argument("--prepared", required=True, help="folder written by data_preparation")
    det.add_argument("--out", required=True, help="folder of trend sets; the set is named after the type")
    det.add_argument("--type", default="pattern", help="label type (default: pattern)")

    ev = sub.add_parser("evaluate_trends", help="score a trend folder against a segmentation")
    ev.add_argument("--trends", required=True, help="trend-set folder")
    ev.add_argument("--prepared", required=True, help="folder written by data_preparation")
    ev.add_argument("--flat", action="store_true", help="the folder holds one Parquet file per trend, named after it")
    ev.add_argument("--segment-column", default="BASELINE_SEGMENTATION")
    ev.add_argument("--out", required=True, help="where to write the scorecard")

    args = parser.parse_args(argv)
    spark = build_session()

    if args.command == "download_dataset":
        from trendlift.sources.warehouse import snapshot_tables

        snapshot_tables(spark, args.url, args.out, properties=_properties(args.property, args.password_env)).show()
    elif args.command == "data_preparation":
        from trendlift.plans.prepare import prepare_dataset

        prepare_dataset(spark, args.input, args.out)
    elif args.command == "detect_trends":
        from trendlift.operators.trends import seasonal_trends
        from trendlift.plans.prepare import LABELLED, prepared_path
        from trendlift.sources.storage import write_trend_set

        labelled = spark.read.parquet(prepared_path(args.prepared, LABELLED))
        cohorts = seasonal_trends(labelled, args.type).drop("TYPE")
        write_trend_set(cohorts, f"{args.out.rstrip('/')}/{args.type}")
    elif args.command == "evaluate_trends":
        from trendlift.plans.jobs import evaluate_trend_folder
        from trendlift.plans.prepare import AUTHORS, prepared_path
        from trendlift.sources.storage import write_table

        authors = spark.read.parquet(prepared_path(args.prepared, AUTHORS))
        card = evaluate_trend_folder(spark, args.trends, authors, args.segment_column, args.flat)
        write_table(card, args.out)


if __name__ == "__main__":
    main()
