"""CLI entry point for ``python -m lyrictide`` and ``spark-submit``."""

from lyrictide.cli import main

if __name__ == "__main__":
    main()
