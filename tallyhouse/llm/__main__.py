"""Entry point for ``python -m tallyhouse.llm``, which lists or runs the corpus jobs."""

from tallyhouse.cli import main
from tallyhouse.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
