"""Data quality checks defined as aggregate expressions and evaluated together in a single read-only pass."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from revlake import DataError
from revlake.functions.parsing import parse_number

log = logging.getLogger(__name__)


class Severity(StrEnum):
    ERROR = "error"
    WARN = "warn"
    INFO = "info"


class OnError(StrEnum):
    """Whether failed error-level checks abort the run or are only reported."""

    RAISE = "raise"
    REPORT = "report"


class QualityError(DataError):
    """Raised when an error-level check fails."""


@dataclass(frozen=True)
class Check:
    """An aggregate metric on a table. With `counts_faults` set, it passes only at 0; otherwise it always passes."""

    name: str
    column: str
    severity: Severity
    observed: Column
    counts_faults: bool = True


def _info_check(name: str, column: str, observed: Column) -> Check:
    return Check(name, column, Severity.INFO, observed, counts_faults=False)


def is_outside(column: str, allowed: Sequence[str]) -> Column:
    """Return whether the value has no exact match in `allowed`. Unlike `NOT IN`, this is true for null."""
    return ~coalesce(col(column).isin(*allowed), lit(False))


def row_count() -> Check:
    return _info_check("row_count", "*", count("*"))


def has_column(df: DataFrame, column: str) -> Check:
    """Check that a column with this exact name exists, in any position."""
    return Check(
        "has_column", column, Severity.ERROR, lit(int(column not in df.columns))
    )


def not_null(column: str) -> Check:
    return Check("not_null", column, Severity.ERROR, count_if(isnull(column)))


def null_count(column: str) -> Check:
    return _info_check("null_count", column, count_if(isnull(column)))


def in_domain(column: str, allowed: Sequence[str]) -> Check:
    return Check("domain", column, Severity.WARN, count_if(is_outside(column, allowed)))


def non_negative(column: str) -> Check:
    """Check that no value is negative. Non-numeric values are ignored."""
    return Check(
        "non_negative", column, Severity.ERROR, count_if(parse_number(column) < 0)
    )


def in_range(column: str, min_value: float, max_value: float) -> Check:
    """Check that values are within the inclusive bounds. Non-numeric values are ignored."""
    return Check(
        "range",
        column,
        Severity.WARN,
        count_if(~parse_number(column).between(min_value, max_value)),
    )


def number_profile(column: str) -> list[Check]:
    """Report the min, max and mean of the column's numeric values."""
    number = parse_number(column)
    statistics = {"min": F.min(number), "max": F.max(number), "mean": avg(number)}
    return [
        _info_check(name, column, observed) for name, observed in statistics.items()
    ]


def prefix_count(name: str, column: str, prefix: str) -> Check:
    """Count values starting with `prefix`. Mixed ID formats have warning severity but never fail the check."""
    return Check(
        name,
        column,
        Severity.WARN,
        count_if(col(column).startswith(prefix)),
        counts_faults=False,
    )


def filled_count(name: str, column: str, where: Column) -> Check:
    """Count non-null values in the rows matching `where`."""
    return _info_check(name, column, count_if(where & col(column).isNotNull()))


def run_checks(df: DataFrame, table_name: str, checks: Sequence[Check]) -> DataFrame:
    """Return one report row per check: `(table_name, check_name, column_name, severity, observed, passed)`."""
    results = [
        struct(
            lit(check.name).alias("check_name"),
            lit(check.column).alias("column_name"),
            lit(check.severity.value).alias("severity"),
            check.observed.cast("double").alias("observed"),
            (check.observed == 0 if check.counts_faults else lit(True)).alias("passed"),
        )
        for check in checks
    ]
    results_df = df.agg(array(*results).alias("results"))
    return results_df.select(lit(table_name).alias("table_name"), inline("results"))


def is_failed_error() -> Column:
    """Return whether a report row is a failed error-level check."""
    return (col("severity") == Severity.ERROR.value) & ~col("passed")


def enforce_checks(report: DataFrame, on_error: OnError = OnError.RAISE) -> None:
    """Log every failed check. In `RAISE` mode, raise on error-level failures, listing each column and count."""
    errors = []
    for check in report.filter(~col("passed")).collect():
        message = f"{check.table_name}.{check.column_name} fails {check.check_name} ({check.observed:.0f})"
        if check.severity == Severity.ERROR:
            errors.append(message)
        log.log(
            logging.ERROR if check.severity == Severity.ERROR else logging.WARNING,
            message,
        )
    if errors and OnError(on_error) is OnError.RAISE:
        raise QualityError("; ".join(errors))
