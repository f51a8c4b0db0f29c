"""CLI entry point for the corpus jobs: ``python -m clickledger.llm JOB --data-dir FOLDER``."""

from clickledger.catalog import get_module_jobs
from clickledger.cli import main

main(offered=get_module_jobs("clickledger.llm.queries"))
