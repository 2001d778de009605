"""Entry point for ``python -m tallyray`` and ``spark-submit``."""

from tallyray.cli import main

if __name__ == "__main__":
    main()
