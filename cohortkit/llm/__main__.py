"""``python -m cohortkit.llm JOB TABLES OUTPUT`` runs one corpus job and writes its result."""

import argparse
from collections.abc import Sequence

from cohortkit.llm import jobs
from cohortkit.session import build_session

_JOBS = (
    jobs.html_extraction,
    jobs.language_id,
    jobs.repetition_rules,
    jobs.toxicity_scores,
    jobs.license_scan,
    jobs.simhash_groups,
    jobs.benchmark_leaks,
    jobs.chat_formatting,
    jobs.bpe_round_trip,
    jobs.training_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    jobs_by_name = {job.__name__: job for job in _JOBS}
    parser = argparse.ArgumentParser(
        "python -m cohortkit.llm", description="Run one corpus job."
    )
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("tables", help="the folder of Parquet tables to read")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    jobs_by_name[args.job](build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
