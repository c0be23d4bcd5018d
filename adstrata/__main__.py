"""CLI entry point for ``python -m adstrata`` and ``spark-submit adstrata/__main__.py``."""

from adstrata.cli import main

main()
