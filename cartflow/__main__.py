"""Entry point for ``python -m cartflow`` and ``spark-submit``."""

from cartflow.cli import main

if __name__ == "__main__":
    main()
