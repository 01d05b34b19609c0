"""CLI entry point for `python -m nutriweave` and `spark-submit`."""

from nutriweave.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
