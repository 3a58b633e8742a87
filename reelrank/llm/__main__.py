"""Run one corpus report on a data directory, and write it or show its first rows."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelrank.llm import queries
from reelrank.session import start_session

REPORTS = (
    queries.page_texts,
    queries.rule_verdicts,
    queries.quality_scores,
    queries.text_likelihoods,
    queries.secret_findings,
    queries.repeated_lines,
    queries.repeated_passages,
    queries.near_duplicate_groups,
    queries.benchmark_overlap,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m reelrank.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        command = commands.add_parser(report.__name__, help=report.__doc__)
        command.set_defaults(report=report)
        command.add_argument("data_dir", help="folder of the input tables")
        command.add_argument("--output", help="new folder for the result, as Parquet")
    arguments = parser.parse_args(argv)
    result = arguments.report(spark or start_session(), arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
