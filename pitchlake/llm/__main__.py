"""CLI entry point for the corpus jobs: ``python -m pitchlake.llm JOB DATA_DIR``."""

from pitchlake.cli import main
from pitchlake.jobs import get_module_jobs
from pitchlake.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
