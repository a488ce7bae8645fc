"""Run a corpus query from the command line: `python -m batchgauge.llm --help`."""

from batchgauge.cli import main
from batchgauge.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
