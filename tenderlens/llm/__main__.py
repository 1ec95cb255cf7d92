"""Run a corpus job on a directory of tables: ``python -m tenderlens.llm --help``."""

import argparse
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import SparkSession

from tenderlens.llm import queries
from tenderlens.session import build_session
from tenderlens.sources.scratch import temporary_scratch

JOBS = {
    "cross-entropy": queries.cross_entropy_scores,
    "boilerplate": queries.pages_without_boilerplate,
    "mix": queries.source_mix,
    "near-duplicates": queries.near_duplicates,
    "neighbours": queries.nearest_embeddings,
    "exact-duplicates": queries.exact_duplicates,
    "quality": queries.quality_scores,
    "languages": queries.languages,
    "tokens": queries.token_digests,
    "secrets": queries.secret_spans,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        "tenderlens.llm", description="Prepare a training corpus."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, help=job.__doc__.replace("%", "%%"))
        subparser.add_argument(
            "--source", required=True, help="the folder of Parquet tables"
        )
        subparser.add_argument(
            "--destination", required=True, help="a new folder for the result"
        )
    args = parser.parse_args(argv)
    session = nullcontext(spark) if spark else build_session(f"tenderlens {args.job}")
    with session as spark, temporary_scratch(spark):
        JOBS[args.job](spark, args.source).write.parquet(args.destination)


if __name__ == "__main__":
    main()
