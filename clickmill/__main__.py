"""Entry point for ``python -m clickmill``. This file can also be passed to ``spark-submit``."""

from clickmill.cli import main

if __name__ == "__main__":
    main()
