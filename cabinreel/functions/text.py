"""Column expressions for parsing titles, tags and numeric strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# These patterns end in \z because Java's $ also matches before a Unicode line separator.
_TITLE_YEAR_PATTERN = r"\(([0-9]{4})\)[ \t\n\x0B\f\r]*\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def release_year(title: Column | str = "title") -> Column:
    """Extract the year from a title's trailing "(YYYY)", or return null if there is none."""
    return F.regexp_extract(title, _TITLE_YEAR_PATTERN, 1).try_cast("int")


def title_without_year(
    title_col: str = "title", year_col: str = "release_year"
) -> Column:
    """Remove every " (YYYY)" that matches the movie's release year from its title."""
    return F.replace(title_col, F.format_string(" (%d)", year_col), F.lit(""))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text for comparison. Return null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def words(text: Column | str) -> Column:
    """Tokenize text into distinct lowercase words (runs of letters in any script)."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0)
    )


def strict_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint. Invalid input and overflow give null."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def strict_decimal(text: Column) -> Column:
    """Parse a plain decimal as a finite double. A cast alone would also accept "NaN" and "4d"."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)
