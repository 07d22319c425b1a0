"""Command line for the two report pipelines.

    python -m isotherm means-report INPUT OUTPUT
    python -m isotherm series-report INPUT OUTPUT [--shards 5]

or the same arguments after ``spark-submit isotherm/__main__.py``. INPUT is a
folder of observation text files (read recursively), OUTPUT the report
folder, replaced if it exists and refused if it overlaps INPUT.
"""

from __future__ import annotations

import argparse
import sys

from isotherm.plans import reports
from isotherm.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="isotherm", description=__doc__.split("\n\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)
    means = commands.add_parser("means-report", help="mean TMIN and TMAX per station, one line each")
    series = commands.add_parser("series-report", help="year-ordered yearly means per station, sharded")
    for command in (means, series):
        command.add_argument("input", help="folder of observation text files")
        command.add_argument("output", help="report folder (replaced)")
    series.add_argument("--shards", type=int, default=5, help="most files to write (default 5)")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "means-report":
        reports.means_report(spark, args.input, args.output)
    else:
        reports.series_report(spark, args.input, args.output, shards=args.shards)
    return 0


if __name__ == "__main__":
    sys.exit(main())
