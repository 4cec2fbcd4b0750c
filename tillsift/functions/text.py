"""String normalization. All other comparisons are case-, whitespace- and accent-sensitive."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lower,
    ltrim,
    octet_length,
    translate,
    trim,
    upper,
    when,
)


def is_not_blank(col_name: str) -> Column:
    """Return whether a string contains any non-space character."""
    return ltrim(col_name) != ""


def normalize_name(col_name: str) -> Column:
    """Trim and uppercase a name, preserving accents. Blank values become null."""
    return when(is_not_blank(col_name), upper(trim(col_name)))


def id_key(col_name: str) -> Column:
    """Normalize an identifier by trimming it and lowercasing ASCII letters only."""
    # ``lower`` is much faster than ``translate`` and equivalent for ASCII-only strings.
    lowercased = when(length(col_name) == octet_length(col_name), lower(col_name))
    return trim(
        lowercased.otherwise(translate(col_name, ascii_uppercase, ascii_lowercase))
    )
