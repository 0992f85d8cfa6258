"""Entry point for ``python -m offerbook`` and for ``spark-submit``."""

from offerbook.cli import main

if __name__ == "__main__":
    main()
