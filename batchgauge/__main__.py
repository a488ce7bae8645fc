"""Entry point for `python -m batchgauge` and `spark-submit`."""

from batchgauge.cli import main

if __name__ == "__main__":
    main()
