"""Entry point for `python -m graphtables` and `spark-submit`."""

from graphtables.cli import main

if __name__ == "__main__":
    main()
