"""Entry point for ``python -m ledgermatch`` and for ``spark-submit``."""

from ledgermatch.cli import main

if __name__ == "__main__":
    main()
