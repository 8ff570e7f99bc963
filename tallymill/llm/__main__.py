"""Entry point for training-data jobs: ``python -m tallymill.llm JOB DATA_DIR``."""

from tallymill.cli import main
from tallymill.llm import jobs

main(modules=[jobs])
