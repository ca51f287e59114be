"""Entry point for `python -m fullyear` and `spark-submit`."""

from fullyear.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
