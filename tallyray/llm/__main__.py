"""CLI for the text corpus jobs: ``python -m tallyray.llm JOB INPUT [--output FOLDER] [--set NAME=VALUE]``."""

from tallyray.cli import find_module_jobs, main
from tallyray.llm import jobs

if __name__ == "__main__":
    main(jobs=find_module_jobs(jobs))
