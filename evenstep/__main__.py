"""Command-line entry point for the two folder jobs: ``python -m evenstep {study,subject} INPUT OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from evenstep import jobs
from evenstep.settings import STANDARD, Protocol

_JOBS = {"study": jobs.run_study, "subject": jobs.run_reports}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job in the active Spark session, creating one if needed."""
    parser = argparse.ArgumentParser(
        prog="evenstep",
        description="Compare the left and right foot in sensor CSV files.",
    )
    parser.add_argument(
        "job", choices=_JOBS, help="study: tables of p-values; subject: written reports"
    )
    parser.add_argument(
        "input_dir", help="a folder of sensor files, or a folder of such folders"
    )
    parser.add_argument(
        "output_dir", help="where the results go; those of an earlier run are replaced"
    )
    parser.add_argument(
        "--coverage",
        choices=("tested", "inner"),
        default=STANDARD.coverage,
        help="compare about the first fifth of each walk (tested) or all of it (inner)",
    )
    parser.add_argument(
        "--pairing",
        choices=("ordinal", "trial"),
        default=STANDARD.pairing,
        help="match files by their place in name order (ordinal) or by their number (trial)",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"evenstep {args.job}").getOrCreate()
    protocol = Protocol(coverage=args.coverage, pairing=args.pairing)
    _JOBS[args.job](spark, args.input_dir, args.output_dir, protocol)


if __name__ == "__main__":
    main()
