"""CLI entry point for ``python -m watchtide`` and ``spark-submit``."""

from watchtide.cli import main

if __name__ == "__main__":
    main()
