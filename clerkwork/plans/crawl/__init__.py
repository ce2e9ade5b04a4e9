"""Scraping and link analysis over a table of fetched responses. These jobs make no network requests."""
