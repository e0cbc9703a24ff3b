"""CLI entry point for `python -m cabinreel` and `spark-submit`."""

from cabinreel.cli import main

if __name__ == "__main__":
    main()
