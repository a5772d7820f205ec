"""CLI entry point for the corpus queries, e.g. ``python -m isopleth.llm list``."""

from isopleth.__main__ import main
from isopleth.llm import queries

if __name__ == "__main__":
    main(jobs={name: getattr(queries, name) for name in queries.__all__})
