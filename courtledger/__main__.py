"""Entry point for ``python -m courtledger`` and ``spark-submit``."""

from courtledger.cli import main

if __name__ == "__main__":
    main()
