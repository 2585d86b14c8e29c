"""CLI entry point for the corpus jobs: ``python -m lodgebook.llm JOB TABLES_DIR [options]``."""

from lodgebook import cli
from lodgebook.llm import queries

cli.main(modules=[queries])
