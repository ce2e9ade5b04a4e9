"""File share jobs: inventories, text processing and attachment encoding."""
