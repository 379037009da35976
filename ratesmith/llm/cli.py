"""Command-line interface for the corpus jobs. Each job reads a folder of tables and writes one Parquet table."""

import argparse
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ratesmith.llm import queries
from ratesmith.session import build_session
from ratesmith.sources.storage import own_scratch, write_table

Job = Callable[[SparkSession, str], DataFrame]

JOBS = {
    job.__name__: job
    for job in (
        queries.source_mix,
        queries.jaccard_join,
        queries.personal_data,
        queries.line_dedup,
        queries.html_extraction,
        queries.nearest_neighbours,
        queries.language_id,
        queries.toxicity,
        queries.decontamination,
        queries.warc_round_trip,
    )
}


def main(jobs: Mapping[str, Job] = JOBS, argv: Sequence[str] | None = None) -> None:
    jobs_help = "\n".join(f"{name}: {job.__doc__}" for name, job in jobs.items())
    parser = argparse.ArgumentParser(
        epilog=jobs_help, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    if len(jobs) > 1:
        parser.add_argument("job", choices=jobs)
    parser.set_defaults(job=next(iter(jobs)))
    parser.add_argument("--input", required=True, metavar="PATH")
    parser.add_argument(
        "--output",
        required=True,
        metavar="PATH",
        help="gets a table named after the job",
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not give one"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    args = parser.parse_args(argv)

    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    with own_scratch():
        output_df = write_table(
            jobs[args.job](spark, args.input), args.output, args.job
        )
    print(f"{args.job}: {output_df.count()} rows written to {args.output}")
