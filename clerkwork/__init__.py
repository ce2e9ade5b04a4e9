"""Back-office Spark jobs: staff reports, access audits, web crawls, ledgers and data cleaning."""

__version__ = "0.2.0"
