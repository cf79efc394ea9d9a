"""Entry point for ``python -m gaugeworks`` and ``spark-submit``."""

from gaugeworks.cli import main

if __name__ == "__main__":
    main()
