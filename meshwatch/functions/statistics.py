"""Statistical expressions for numeric columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, covar_pop, get, lit, stddev_pop, try_divide, when


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def is_finite(value: Column | str) -> Column:
    """Check that a number is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def is_non_constant(value: Column | str) -> Column:
    """Return an aggregate that checks whether values vary, using min and max to avoid variance rounding error."""
    return F.min(value) < F.max(value)


def pearson(x: str, y: str) -> Column:
    """Return the Pearson correlation aggregate of two non-null columns, or null if either is constant."""
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(is_non_constant(x) & is_non_constant(y), finite_or_null(r))


def name_at(names: Sequence[str], index_col: str) -> Column:
    """Look up a name by the zero-based index in ``index_col``."""
    return get(lit(list(names)), col(index_col))
