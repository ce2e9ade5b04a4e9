"""Batch jobs, with one package per business domain.

Each module has two layers: DataFrame transformations, and ``@job`` entry points that read the
tables, apply the transformations and write the outputs.
"""
