"""Entry point for ``python -m visitloom`` and for ``spark-submit``."""

from visitloom.cli import main

if __name__ == "__main__":
    main()
