"""Entry point for running the CLI with `python -m clickloom` or `spark-submit`."""

from clickloom.cli import main

if __name__ == "__main__":
    main()
