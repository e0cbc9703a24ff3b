"""Column expressions for null handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike `dropna`, this allows predicate pushdown."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
