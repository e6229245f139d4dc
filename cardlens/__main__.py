"""CLI entry point for ``python -m cardlens`` and ``spark-submit cardlens/__main__.py``."""

from cardlens.cli import main

if __name__ == "__main__":
    main()
