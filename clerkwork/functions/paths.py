"""Column expressions for parsing '/'-separated paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clerkwork.functions.text import ColumnOrName


def file_name(path: ColumnOrName) -> Column:
    """Return the path segment after the last '/'."""
    return F.substring_index(path, "/", -1)


def parent_path(path: ColumnOrName) -> Column:
    """Return the path before the last '/', or '' if there is no separator."""
    return F.substr(path, F.lit(1), F.length(path) - F.length(file_name(path)) - 1)


def extension(path: ColumnOrName) -> Column:
    """Return the lowercase extension after the file name's last '.', or '' if there is none."""
    return F.lower(F.regexp_extract(file_name(path), r"\.([^.]*+)\z", 1))


def depth(path: ColumnOrName) -> Column:
    """Count the '/' separators in the path."""
    return F.octet_length(path) - F.octet_length(F.replace(path, F.lit("/")))


def self_and_ancestors(path: ColumnOrName) -> Column:
    """Return an array of ancestor paths (the prefix before each '/'), followed by the path itself."""
    levels = F.sequence(F.lit(1), depth(path) + 1)
    return F.transform(
        levels,
        lambda level: F.call_function("substring_index", path, F.lit("/"), level),
    )
