"""Command line: load the warehouse, run the analyses, refresh the dashboard.

    python -m martlake generate  --raw RAW_DIR [--customers N --products N --transactions N]
    python -m martlake refresh   --raw RAW_DIR --warehouse WH_DIR
    python -m martlake analyses  --warehouse WH_DIR --out OUT_DIR
    python -m martlake dashboard --warehouse WH_DIR --out OUT_DIR [--year 2022] [--region North]
    python -m martlake sql       --warehouse WH_DIR "SELECT ..."

Add ``--master local[8]`` to run without a cluster. Each command prints the
row counts (or the query result) it produced.
"""

from __future__ import annotations

import argparse
import logging

from martlake.plans import jobs, warehouse
from martlake.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="martlake")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)

    refresh = sub.add_parser("refresh", help="load the raw tables into the star-schema warehouse")
    refresh.add_argument("--raw", required=True)
    refresh.add_argument("--warehouse", required=True)
    refresh.add_argument("--no-generate", action="store_true", help="fail instead of generating missing input")

    generate = sub.add_parser("generate", help="write generated customers, products and order lines as CSV")
    generate.add_argument("--raw", required=True)
    generate.add_argument("--customers", type=int, default=5_000)
    generate.add_argument("--products", type=int, default=500)
    generate.add_argument("--transactions", type=int, default=50_000)
    generate.add_argument("--seed", type=int, default=42)

    analyses = sub.add_parser("analyses", help="run the twelve warehouse analyses")
    analyses.add_argument("--warehouse", required=True)
    analyses.add_argument("--out", required=True)

    dashboard = sub.add_parser("dashboard", help="compute the dashboard datasets for one filter choice")
    dashboard.add_argument("--warehouse", required=True)
    dashboard.add_argument("--out", required=True)
    dashboard.add_argument("--year", type=int, default=None)
    dashboard.add_argument("--region", default=None)

    sql = sub.add_parser("sql", help="run SQL over the warehouse tables")
    sql.add_argument("--warehouse", required=True)
    sql.add_argument("query")

    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(args.master)
    if args.command == "refresh":
        result = warehouse.refresh_warehouse(spark, args.raw, args.warehouse, generate_if_missing=not args.no_generate)
    elif args.command == "generate":
        result = warehouse.generate_raw_tables(
            spark, args.raw, args.customers, args.products, args.transactions, args.seed
        )
    elif args.command == "analyses":
        result = jobs.run_all_analyses(spark, args.warehouse, args.out)
    elif args.command == "dashboard":
        result = jobs.dashboard_refresh(spark, args.warehouse, args.out, args.year, args.region)
    else:
        result = warehouse.query_warehouse(spark, args.warehouse, args.query)
    result.show(100, truncate=False)


if __name__ == "__main__":
    main()
