"""CLI entry point for ``python -m casetally`` and ``spark-submit``."""

from casetally.cli import main

if __name__ == "__main__":
    main()
