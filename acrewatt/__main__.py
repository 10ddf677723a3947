"""Entry point for `python -m acrewatt` and spark-submit."""

from acrewatt.cli import main

if __name__ == "__main__":
    main()
