"""Entry point for ``python -m vouchlens`` and for ``spark-submit``."""

from vouchlens.cli import main

if __name__ == "__main__":
    main()
