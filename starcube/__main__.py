"""CLI entry point: run `python -m starcube`, or pass this file to `spark-submit`."""

from starcube.cli import main

if __name__ == "__main__":
    main()
