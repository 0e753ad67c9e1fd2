"""Entry point for `python -m treelens` and `spark-submit`."""

from treelens.cli import main

if __name__ == "__main__":
    main()
