"""Validation suites to run on each bronze table after a load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from revlake.domain import CUSTOMERS, FEEDBACKS, SUBSCRIPTIONS, Source
from revlake.functions.business import MAX_SCORE, MIN_SCORE
from revlake.quality import checks
from revlake.quality.checks import Check

# Categorical columns that the suites validate against their allowed values.
CHECKED_DOMAINS = {
    CUSTOMERS: ("plan", "segment"),
    SUBSCRIPTIONS: ("billing_cycle",),
    FEEDBACKS: ("type", "channel", "sentiment"),
}


def required_values(source: Source) -> list[Check]:
    return [checks.not_null(column) for column in source.required]


def optional_values(source: Source) -> list[Check]:
    return [checks.null_count(column) for column in source.optional]


def domains(source: Source) -> list[Check]:
    return [
        checks.in_domain(column, source.domains[column])
        for column in CHECKED_DOMAINS[source]
    ]


def id_format_checks() -> list[Check]:
    """Return checks that count the subscription IDs from each of the two billing systems."""
    return [
        checks.prefix_count("prefix_upper", "subscription_id", "SUB-"),
        checks.prefix_count("prefix_lower", "subscription_id", "sub_"),
    ]


def score_range_check() -> Check:
    return checks.in_range("nps_score", MIN_SCORE, MAX_SCORE)


def score_channel_checks() -> list[Check]:
    """Return checks that count non-null scores on the expected 'nps' channel versus all other channels."""
    is_nps_channel = col("channel").eqNullSafe("nps")
    return [
        checks.filled_count("filled_on_nps", "nps_score", is_nps_channel),
        checks.filled_count("filled_elsewhere", "nps_score", ~is_nps_channel),
    ]


_SOURCE_SPECIFIC_CHECKS = {
    CUSTOMERS: lambda: domains(CUSTOMERS),
    SUBSCRIPTIONS: lambda: [
        checks.non_negative("mrr"),
        *checks.number_profile("mrr"),
        *domains(SUBSCRIPTIONS),
        *id_format_checks(),
    ],
    FEEDBACKS: lambda: [
        score_range_check(),
        *domains(FEEDBACKS),
        *score_channel_checks(),
    ],
}


def validate(
    bronze: DataFrame, source: Source, extra: Sequence[Check] = ()
) -> DataFrame:
    """Run the source's standard suite and any `extra` checks on `bronze` and return the report."""
    suite = [
        checks.row_count(),
        *required_values(source),
        *optional_values(source),
        *_SOURCE_SPECIFIC_CHECKS[source](),
        *extra,
    ]
    return checks.run_checks(bronze, source.bronze_table, suite)
