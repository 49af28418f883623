"""Entry point for running a job with ``python -m tripgauge`` or ``spark-submit``."""

from tripgauge.cli import main

if __name__ == "__main__":
    main()
