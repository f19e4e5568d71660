"""Column expressions that use only built-in Spark functions, avoiding Python UDFs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it to handle dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_names(df: DataFrame, *names: str) -> list[str]:
    """Generate temporary column names that do not collide with any column in `df`."""
    prefix = "_"
    while any(column.startswith(prefix) for column in df.columns):
        prefix += "_"
    return [prefix + name for name in names]
