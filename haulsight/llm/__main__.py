"""`python -m haulsight.llm`: run one of the corpus jobs."""

from haulsight.catalog import discover_jobs
from haulsight.cli import build_job_parser, run_command
from haulsight.llm import jobs

if __name__ == "__main__":
    run_command(
        build_job_parser(
            "haulsight.llm",
            "Preparing a text corpus on Apache Spark.",
            discover_jobs(jobs),
        )[0]
    )
