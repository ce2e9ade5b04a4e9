"""Run a corpus query from the command line: ``python -m clerkwork.llm QUERY DATA_DIR [options]``."""

from clerkwork.__main__ import main
from clerkwork.llm.queries import QUERIES

if __name__ == "__main__":
    main(jobs={query.__name__: query for query in QUERIES})
