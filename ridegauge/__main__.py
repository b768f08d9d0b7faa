"""CLI entry point. Run `python -m ridegauge --help`, or pass this file to `spark-submit`."""

from ridegauge.cli import main

if __name__ == "__main__":
    main()
