"""CLI entry point for ``python -m voltreel`` and ``spark-submit voltreel/__main__.py``."""

from voltreel.cli import main

if __name__ == "__main__":
    main()
