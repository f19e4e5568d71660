"""Warnings for values that a daily run did not recognize or set to null. No rows are dropped."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, isnull, lit, struct, when

from revlake.domain import DATE_FORMATS, FEEDBACKS, Source
from revlake.functions.parsing import parse_number
from revlake.layers.silver import CLEANING, raw_value
from revlake.quality.profiles import find_domain_violations
from revlake.quality.suites import CHECKED_DOMAINS

WARNING_COLUMNS = ("table_name", "column_name", "warning", "bad_value")


def unknown_categories(bronze: DataFrame, source: Source) -> DataFrame:
    """Return the `row_count` of each value, including null, that fails a domain check in the source's suite."""
    violations_df = find_domain_violations(
        bronze, {column: source.domains[column] for column in CHECKED_DOMAINS[source]}
    )
    labels = {"table_name": lit(source.bronze_table), "warning": lit("domain")}
    return violations_df.withColumns(labels).select(*WARNING_COLUMNS, "row_count")


def count_discarded_values(
    bronze: DataFrame,
    source: Source,
    order_col: str,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Return the `row_count` of each raw date and score that cleaning sets to null, for rows that reach silver."""
    rules = CLEANING[source].reading(date_formats)
    reasons = dict.fromkeys(rules.dates, lit("unreadable_date"))
    if source is FEEDBACKS:
        is_number = parse_number(raw_value("nps_score")).isNotNull()
        reasons["nps_score"] = when(is_number, "score_out_of_range").otherwise(
            "unreadable_score"
        )

    def build_warning(column: str, reason: Column) -> Column:
        fields = lit(source.silver_table), lit(column), reason, raw_value(column)
        return when(
            isnull(column),
            struct(
                *(field.alias(name) for field, name in zip(fields, WARNING_COLUMNS))
            ),
        )

    cleaned_df = rules.traced(bronze, order_col, is_stored=True)
    warnings_df = cleaned_df.select(
        inline(array(*(build_warning(*pair) for pair in reasons.items())))
    )
    return (
        warnings_df.filter(col("bad_value").isNotNull())
        .groupBy(*WARNING_COLUMNS)
        .agg(count("*").alias("row_count"))
    )
