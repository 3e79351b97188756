"""Small helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def first_match(
    cases: Mapping[str, Column], otherwise: Column | str | None = None
) -> Column:
    """Return the label of the first case whose condition is true. Null conditions do not match."""
    case_expr = F
    for label, condition in cases.items():
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def is_true(condition: ColumnOrName) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(as_column(condition), lit(False))


def or_zero(value: ColumnOrName) -> Column:
    """Coalesce a null value to 0."""
    return coalesce(as_column(value), lit(0))


def zero_fill_exprs(*column_names: str) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that fills nulls from an outer join with 0, preserving column types."""
    return {name: or_zero(name) for name in column_names}
