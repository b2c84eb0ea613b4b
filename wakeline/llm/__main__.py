"""Apply one corpus operator to a dataset folder, and write the result to a new Parquet folder."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wakeline.llm import queries
from wakeline.session import build_session

JOBS = {
    "pack": queries.packed_pieces,
    "score-quality": queries.quality_scores,
    "quality-rules": queries.quality_rule_verdicts,
    "find-leaks": queries.benchmark_leaks,
    "group-near-duplicates": queries.near_duplicate_groups,
    "dedup-lines": queries.deduplicated_lines,
    "find-secrets": queries.secret_findings,
    "score-toxicity": queries.toxicity_scores,
    "identify-languages": queries.predicted_languages,
    "archive": queries.archived_pages,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m wakeline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(name, help=job.__doc__.replace("%", "%%"))
        job_parser.add_argument(
            "--data",
            required=True,
            help="folder with documents.parquet and the other tables",
        )
        job_parser.add_argument("--output", required=True, help="folder for the result")
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(
        SparkSession.getActiveSession() or build_session(), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
