"""Columns and allowed categorical values for the three data sources of a subscription business."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

# Default reporting dates for named queries: one for exports, and one for exports with later changes applied.
# They are fixed so that results are reproducible.
DEFAULT_AS_OF = date(2024, 1, 20)
DEFAULT_AS_OF_CHANGES = date(2024, 2, 3)

# CSV values treated as null in every export, and the additional markers used by the customer export.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")
SPREADSHEET_NULL_MARKERS = (
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Default input date formats; can be overridden per run.
DATE_FORMATS = ("yyyy-MM-dd",)

# Allowed values of the categorical columns, spelled as in the source systems.
PLANS = ("starter", "growth", "enterprise")
SEGMENTS = ("SMB", "Mid-Market", "Enterprise")
CUSTOMER_STATUSES = ("active", "churned", "trial")
SUBSCRIPTION_STATUSES = ("active", "cancelled", "trial")
BILLING_CYCLES = ("monthly", "annual")
FEEDBACK_TYPES = ("praise", "bug", "complaint", "feature_request", "support")
CHANNELS = ("nps", "suporte", "formulario", "email", "plataforma")
SENTIMENTS = ("positive", "negative", "neutral")


@dataclass(frozen=True, eq=False)
class Source:
    """Schema of a source system's export. The first column is the primary key."""

    name: str
    columns: tuple[str, ...]
    optional: tuple[str, ...]
    domains: Mapping[str, tuple[str, ...]]
    null_markers: tuple[str, ...] = NULL_MARKERS

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(column for column in self.columns if column not in self.optional)

    @property
    def export_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.name}"

    @property
    def silver_table(self) -> str:
        return f"silver_{self.name}"


CUSTOMERS = Source(
    name="customers",
    columns=(
        "customer_id",
        "name",
        "email",
        "plan",
        "segment",
        "status",
        "created_at",
        "country",
    ),
    optional=("country",),
    domains={"plan": PLANS, "segment": SEGMENTS, "status": CUSTOMER_STATUSES},
    null_markers=NULL_MARKERS + SPREADSHEET_NULL_MARKERS,
)
SUBSCRIPTIONS = Source(
    name="subscriptions",
    columns=(
        "subscription_id",
        "customer_id",
        "plan",
        "status",
        "mrr",
        "start_date",
        "end_date",
        "billing_cycle",
    ),
    optional=("end_date",),
    domains={
        "plan": PLANS,
        "status": SUBSCRIPTION_STATUSES,
        "billing_cycle": BILLING_CYCLES,
    },
)
FEEDBACKS = Source(
    name="feedbacks",
    columns=(
        "feedback_id",
        "customer_id",
        "type",
        "channel",
        "sentiment",
        "message",
        "created_at",
        "nps_score",
        "resolved",
    ),
    optional=("customer_id", "nps_score", "resolved"),
    domains={"type": FEEDBACK_TYPES, "channel": CHANNELS, "sentiment": SENTIMENTS},
)
SOURCES = (CUSTOMERS, SUBSCRIPTIONS, FEEDBACKS)
