"""Entry point for `python -m creditroll` and `spark-submit`."""

from creditroll.cli import main

if __name__ == "__main__":
    main()
