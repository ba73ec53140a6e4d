"""CLI entry point. Run ``python -m weirflow``, or pass this file to ``spark-submit``."""

from weirflow.cli import main

if __name__ == "__main__":
    main()
