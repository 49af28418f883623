"""Command-line entry point for corpus jobs: ``python -m tripgauge.llm JOB DATA_DIR``."""

from tripgauge import llm
from tripgauge.cli import main

if __name__ == "__main__":
    main(package=llm)
