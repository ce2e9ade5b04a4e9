"""Load, merge and export feeds produced by earlier crawls."""
