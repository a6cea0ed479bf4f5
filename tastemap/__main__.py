"""CLI entry point. Run ``python -m tastemap``, or pass this file to ``spark-submit``."""

from tastemap.cli import main

if __name__ == "__main__":
    main()
