"""Command line: ``python -m formwright <command> --input FOLDER --output FOLDER``.

Commands:
  convert-scanned   order lines, checks and rejects of the scanned forms
  convert-uploads   the same for the uploaded workbook files
  reports           one styled report workbook per accepted form
  query NAME        any named query, written as Parquet to --output
"""

from __future__ import annotations

import argparse


def main(argv=None) -> None:
    from formwright.plans import analytics, jobs, queries
    from formwright.session import build_session

    parser = argparse.ArgumentParser(prog="formwright")
    parser.add_argument("command", choices=["convert-scanned", "convert-uploads", "reports", "query"])
    parser.add_argument("name", nargs="?", help="query name for the query command")
    parser.add_argument("--input", required=True, help="folder holding the input tables")
    parser.add_argument("--output", required=True, help="output folder")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master) if args.master else build_session()
    if args.command == "convert-scanned":
        jobs.convert_scanned_forms(spark, args.input, args.output)
    elif args.command == "convert-uploads":
        jobs.convert_uploaded_files(spark, args.input, args.output)
    elif args.command == "reports":
        jobs.write_reports(spark, args.input, args.output)
    else:
        fn = getattr(queries, args.name, None) or getattr(analytics, args.name)
        fn(spark, args.input).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
