"""CLI entry point for ``python -m isotherm`` and ``spark-submit isotherm/__main__.py``."""

from isotherm.cli import main

if __name__ == "__main__":
    main()
