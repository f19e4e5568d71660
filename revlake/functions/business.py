"""Business rules shared across tables, defined as expressions over silver-layer columns."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from revlake.functions import ColumnOrName, as_column
from revlake.functions.numbers import percent

# Valid NPS score range, and the inclusive thresholds for promoters and detractors.
MIN_SCORE, MAX_SCORE = 0, 10
PROMOTER_FROM, DETRACTOR_UP_TO = 9, 6

PROBLEM_TYPES = ("bug", "complaint")
PAID_STATUSES = ("active", "cancelled")


def has_not_ended(as_of: date | Column) -> Column:
    """Check whether a subscription's `end_date` (its first day without service) is null or after `as_of`."""
    return coalesce(col("end_date") > lit(as_of), lit(True))


def is_active(as_of: date | Column) -> Column:
    """Check whether a subscription has status 'active' and has not ended by `as_of`."""
    return (col("status") == "active") & has_not_ended(as_of)


def is_paid() -> Column:
    """Check whether a subscription is or was billed, which excludes trials."""
    return col("status").isin(*PAID_STATUSES)


def has_paid_service() -> Column:
    """Check whether a subscription has a non-empty paid period from `start_date` to `end_date` (exclusive).

    If `end_date` is null, an active subscription is open-ended, while a cancelled one has no known period.
    """
    has_period = coalesce(
        col("end_date") > col("start_date"), col("status") == "active"
    )
    return is_paid() & col("start_date").isNotNull() & has_period


def is_in_service_on(as_of: date | Column) -> Column:
    """Check whether `as_of` falls within a subscription's paid period."""
    return has_paid_service() & (col("start_date") <= lit(as_of)) & has_not_ended(as_of)


def is_problem() -> Column:
    """Check whether a feedback item is a bug report or a complaint."""
    return col("type").isin(*PROBLEM_TYPES)


def is_open_problem() -> Column:
    """Check whether a feedback item is an unresolved bug report or complaint."""
    return is_problem() & ~col("resolved")


def is_valid_nps_score(score: ColumnOrName = "nps_score") -> Column:
    """Check whether a score is within the valid NPS range."""
    return as_column(score).between(MIN_SCORE, MAX_SCORE)


def nullify_invalid_nps_score(score: Column, channel: Column) -> Column:
    """Set out-of-range scores from the 'nps' channel to null. Scores from other channels are unchanged."""
    return when((channel != "nps") | is_valid_nps_score(score), score)


def score_aggregates() -> list[Column]:
    """Return additive aggregates used to compute the mean score and the Net Promoter Score."""
    score = col("nps_score")
    return [
        count(score).alias("scores"),
        F.sum(score).alias("score_sum"),
        count_if(score >= PROMOTER_FROM).alias("promoters"),
        count_if(score <= DETRACTOR_UP_TO).alias("detractors"),
    ]


def net_promoter_score() -> Column:
    """Compute promoters minus detractors as a percentage of all scores, using the `score_aggregates` columns."""
    return percent(col("promoters") - col("detractors"), "scores")


def latest_score() -> Column:
    """Return an aggregate for the latest valid NPS score, breaking date ties by the highest `feedback_id`."""
    return F.max(
        when(is_valid_nps_score(), struct("created_at", "feedback_id", "nps_score"))
    )["nps_score"]
