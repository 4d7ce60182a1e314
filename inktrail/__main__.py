"""Entry point for `python -m inktrail` and for `spark-submit`."""

from inktrail.cli import main

if __name__ == "__main__":
    main()
