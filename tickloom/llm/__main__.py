"""Command-line entry point for corpus jobs: ``python -m tickloom.llm JOB DATA_DIR [--output FOLDER]``."""

import argparse

from tickloom.llm import jobs
from tickloom.session import build_session

_JOBS = (
    jobs.url_verdicts,
    jobs.page_texts,
    jobs.secret_findings,
    jobs.toxicity_scores,
    jobs.unrepeated_lines,
    jobs.simhash_groups,
    jobs.embedding_groups,
    jobs.top_inner_products,
    jobs.source_mix,
    jobs.token_digests,
)


def main() -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m tickloom.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args()
    result_df = options.job(build_session(), options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
