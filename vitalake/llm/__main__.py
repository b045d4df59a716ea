"""Run a ready-made corpus job from the command line."""

import argparse
import inspect
from collections.abc import Sequence

from vitalake.llm import jobs
from vitalake.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.toxicity_scores,
        jobs.source_mix,
        jobs.secret_findings,
        jobs.packing_layout,
        jobs.quality_verdicts,
        jobs.near_duplicate_documents,
        jobs.near_duplicate_embeddings,
        jobs.repeated_passage_removal,
        jobs.formatted_conversations,
        jobs.url_verdicts,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m vitalake.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(job))
        subparser.add_argument("--data-dir", required=True, help="the corpus folder")
        subparser.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing it",
        )
    args = parser.parse_args(argv)
    result = JOBS[args.job](build_session(), args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
