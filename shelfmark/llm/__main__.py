"""Entry point for running the corpus operators with ``python -m shelfmark.llm``."""

from shelfmark.llm.cli import main

if __name__ == "__main__":
    main()
