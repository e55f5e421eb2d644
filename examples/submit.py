"""CLI entry point for ``spark-submit``. Requires the package to be installed."""

from ebbwatch.__main__ import main

if __name__ == "__main__":
    main()
