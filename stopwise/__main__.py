"""Entry point for `python -m stopwise` and spark-submit."""

from stopwise.cli import main

if __name__ == "__main__":
    main()
