"""Entry point for ``python -m fundloom`` and for ``spark-submit``."""

from fundloom.cli import main

if __name__ == "__main__":
    main()
