"""Run a job with ``python -m coppice``, or pass this file to ``spark-submit``."""

from coppice.cli import main

if __name__ == "__main__":
    main()
