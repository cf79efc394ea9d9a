"""Entry point for the text jobs, run with ``python -m gaugeworks.llm`` or ``spark-submit``."""

from gaugeworks.llm.cli import main

if __name__ == "__main__":
    main()
