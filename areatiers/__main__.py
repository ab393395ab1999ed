"""Command line: run the national or single-state tier report job.

    python -m areatiers --tables DIR --out DIR [--state 11]
    python -m areatiers --customers-csv FILE --products-csv 'DIR/product_*.csv' \
        --base-dir DIR --out DIR [--store DIR] [--state 11]
    python -m areatiers --versions c5 p3 --customer-root R --product-root R --base-root R \
        --tables-root R --output-root R [--split-by-state] [--write-table] [--no-store]

The first two forms write one headed CSV file per level under ``--out`` and resume a
stopped run in place.  The versioned form reads ``{customer-root}/{cv}/{cv}.csv``,
``{product-root}/v{pv}/product_*.csv`` and ``{base-root}/{level}BaseData.csv``, keeps
stored copies under ``--tables-root`` and writes ``CustomerProduct{pv}{level}{state}.csv``
under ``{output-root}/{pv}``.

"""

from __future__ import annotations

import argparse

from areatiers.operators.filters import check_state
from areatiers.plans.inputs import csv_report_inputs, report_inputs
from areatiers.config import LEVELS, RunPaths
from areatiers.plans.reports import run_tier_reports, run_versioned_reports
from areatiers.session import build_session, input_bytes, size_shuffle_partitions


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments and run the job."""
    parser = argparse.ArgumentParser(prog="areatiers", description=__doc__.splitlines()[0])
    parser.add_argument("--tables", help="folder of landed Parquet tables")
    parser.add_argument("--customers-csv", help="raw customer file")
    parser.add_argument("--products-csv", help="glob of raw product files")
    parser.add_argument("--base-dir", help="folder of {level}BaseData.csv files")
    parser.add_argument("--line-breaks", action="store_true", help="fields of the CSV inputs hold line breaks")
    parser.add_argument("--store", help="folder for stored typed copies of CSV inputs")
    parser.add_argument("--out", help="output folder for the reports")
    parser.add_argument("--versions", nargs=2, metavar=("CUSTOMER", "PRODUCT"), help="data versions to report on")
    for root in ("customer", "product", "base", "tables", "output"):
        parser.add_argument(f"--{root}-root", help=f"root folder of {root} data (versioned form)")
    parser.add_argument("--split-by-state", action="store_true", help="also write CSV folders per state")
    parser.add_argument("--write-table", action="store_true", help="also store each report as a table")
    parser.add_argument("--no-store", action="store_true", help="do not keep stored copies of the inputs")
    parser.add_argument("--format", default="parquet", help="stored-table format")
    parser.add_argument("--state", default="All", help="'All' or a state code")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=None,
                        help="initial shuffle partitions (default: sized from the input bytes)")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    state = check_state(args.state)
    if args.shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(args.shuffle_partitions))
    else:
        if args.versions:
            inputs_at = [f"{args.customer_root}/{args.versions[0]}", f"{args.product_root}/v{args.versions[1]}"]
        elif args.tables:
            inputs_at = [args.tables]
        else:
            inputs_at = [p for p in (args.customers_csv, args.products_csv) if p]
        size_shuffle_partitions(spark, input_bytes(spark, inputs_at))
    if args.versions:
        paths = RunPaths(args.customer_root, args.product_root, args.base_root, args.tables_root,
                         args.output_root, args.versions[0], args.versions[1], args.format)
        for level, written in run_versioned_reports(spark, paths, state, not args.no_store, True,
                                                    args.split_by_state, args.write_table).items():
            print(f"{level}: {', '.join(written)}")
        return
    if not args.out:
        parser.error("--out is required")
    if args.tables:
        inputs = report_inputs(spark, args.tables, state)
    elif args.customers_csv and args.products_csv and args.base_dir:
        # A rerun resumes a stopped one, so partial stored copies are rebuilt.
        inputs = csv_report_inputs(spark, args.customers_csv, args.products_csv, args.base_dir, state, args.store,
                                   rebuild_partial=True, line_breaks=args.line_breaks)
    else:
        parser.error("give --tables, or --customers-csv, --products-csv and --base-dir")
    run_tier_reports(spark, inputs, args.out, state, resume=True)
    print(f"wrote {len(LEVELS)} reports to {args.out}")


if __name__ == "__main__":
    main()
