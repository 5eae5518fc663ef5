"""Entry point for ``python -m tillmark`` and for ``spark-submit``."""

from tillmark.cli import main

if __name__ == "__main__":
    main()
