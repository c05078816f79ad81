"""CLI entry point. Run with `python -m mailframe`, or pass this file to `spark-submit`."""

from mailframe.cli import main

if __name__ == "__main__":
    main()
