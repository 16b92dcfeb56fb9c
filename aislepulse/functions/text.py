"""Column expressions for string handling and CSV parsing."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Matches a comma followed by a quoted or unquoted field. Possessive quantifiers keep matching
# linear in time and prevent stack overflows on long fields.
_CSV_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def all_non_empty(*col_names: str) -> Column:
    """Return whether all the given columns are non-null and non-empty."""
    return reduce(
        and_, (col(name).isNotNull() & (col(name) != "") for name in col_names)
    )


def empty_as_null(col_name: str) -> Column:
    """Convert empty strings to null so that aggregates ignore them."""
    return when(col(col_name) != "", col(col_name))


def split_csv_line(line: Column) -> Column:
    """Split an RFC 4180 line into an array of fields, preserving their quotes.

    `from_csv` requires a known column count and cannot distinguish empty from missing fields.
    """
    tokens = regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN), 1)
    return when(line.contains('"'), tokens).otherwise(split(line, ","))


def csv_field(tokens: Column, index: Column) -> Column:
    """Return the unquoted field at a zero-based index, or null if the index is out of range."""
    return unquote(get(tokens, index))


def unquote(token: Column) -> Column:
    """Strip the enclosing quotes from a quoted CSV field and unescape its doubled quotes."""
    unquoted = replace(token.substr(lit(2), length(token) - 2), lit('""'), lit('"'))
    return when(token.startswith('"') & token.endswith('"'), unquoted).otherwise(token)
