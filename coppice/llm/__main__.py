"""Command-line entry point: ``python -m coppice.llm JOB DATA`` runs one corpus job."""

from coppice.cli import main
from coppice.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
