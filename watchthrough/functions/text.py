"""Integer parsing and blank checks for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def try_parse_long(col_name: str) -> Column:
    """Parse digits with an optional sign as a long, ignoring surrounding spaces. Return null for anything else."""
    return F.expr(
        rf"CASE WHEN {col_name} RLIKE r'\A *[+-]?[0-9]+ *\z' THEN try_cast({col_name} AS BIGINT) END"
    )


def is_blank(col_name: str) -> Column:
    """Check whether the string is empty or only whitespace. Return null for null input."""
    return F.col(col_name).rlike(r"(?U)\A\s*\z")
