"""Command line of the whole job: ``python -m linkrank INPUT OUTPUT_PREFIX DAMPING``."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from .plans.jobs import analyze_graph, refuse_existing
from .session import build_session, path_exists


def damping_factor(text: str) -> float:
    value = float(text)
    if not 0 <= value <= 1:
        raise ValueError(text)
    return value


def main(arguments: Sequence[str] | None = None) -> int:
    """Run the job and print what it wrote; returns the exit status.

    Bad arguments, a missing input and existing output folders end it before any work.
    """
    parser = argparse.ArgumentParser(prog="linkrank", description="Rank the nodes of a link graph.")
    parser.add_argument("input", help="file or folder of lines `node target target ...`")
    parser.add_argument("output_prefix", help="folder for graph/, output/ and top10Nodes/")
    parser.add_argument("damping", type=damping_factor, help="damping factor from 0 to 1, such as 0.85")
    given = parser.parse_args(arguments)
    spark = build_session()
    try:
        if not path_exists(spark, given.input):
            raise FileNotFoundError(f"input does not exist: {given.input}")
        refuse_existing(spark, given.output_prefix)
        report = analyze_graph(spark, given.input, given.output_prefix, given.damping)
    except Exception as error:
        print(f"linkrank: {error}", file=sys.stderr)
        return 1
    print(f"statistics: {report.statistics_path}")
    print(f"ranks: {report.ranks_path}")
    print(f"top ten: {report.top_path}")
    print(f"steps: {report.steps}{'' if report.converged else ' (not converged)'}")
    print(f"seconds for the first ten steps: {report.seconds_first_ten_steps:.1f}")
    print(f"seconds in total: {report.seconds_total:.1f}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
