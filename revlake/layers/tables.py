"""Access to the seven silver and gold tables, whether they are stored or derived on demand."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from revlake import DataError
from revlake.domain import CUSTOMERS, DEFAULT_AS_OF, FEEDBACKS, SUBSCRIPTIONS
from revlake.layers import gold, silver
from revlake.session import materialize
from revlake.sources.extracts import read_raw
from revlake.sources.warehouse import Warehouse

WIDE_TABLE = "gold_customer_subscription"
MRR_TABLE = "gold_mrr_by_dimension"
CHURN_TABLE = "gold_churn_analysis"
FEEDBACK_METRICS_TABLE = "gold_feedback_metrics"


class MixedRefreshError(DataError):
    """Raised when stored tables come from different runs, e.g. during a refresh or after an interrupted one."""


class Layers(ABC):
    """The silver and gold tables as of a given date. Each table is loaded lazily on first access."""

    def __init__(self, as_of: date):
        self.as_of = as_of
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    @abstractmethod
    def _open(self, name: str) -> DataFrame:
        """Read or derive a table."""

    def rereadable(self, df: DataFrame) -> DataFrame:
        """Make a projection of a table cheap to scan repeatedly. This is a no-op for stored tables."""
        return df

    @property
    def customers(self) -> DataFrame:
        return self[CUSTOMERS.silver_table]

    @property
    def subscriptions(self) -> DataFrame:
        return self[SUBSCRIPTIONS.silver_table]

    @property
    def feedbacks(self) -> DataFrame:
        return self[FEEDBACKS.silver_table]


GOLD_TABLES: dict[str, Callable[[Layers], DataFrame]] = {
    WIDE_TABLE: lambda layers: gold.build_customer_subscription(
        layers.subscriptions, layers.customers
    ),
    MRR_TABLE: lambda layers: gold.build_mrr_by_dimension(layers[WIDE_TABLE]),
    CHURN_TABLE: lambda layers: gold.build_churn_analysis(layers[WIDE_TABLE]),
    FEEDBACK_METRICS_TABLE: lambda layers: gold.build_feedback_metrics(
        layers.feedbacks, layers.customers
    ),
}


class StoredLayers(Layers):
    """Tables written by the warehouse's latest refresh. Reading one from another run raises `MixedRefreshError`."""

    def __init__(self, warehouse: Warehouse):
        metadata = warehouse.version(CUSTOMERS.silver_table).notes
        super().__init__(date.fromisoformat(metadata["as_of"]))
        self.warehouse = warehouse
        self.run_id = metadata["run_id"]

    def _open(self, name: str) -> DataFrame:
        version = self.warehouse.version(name)
        table_run_id = version.notes.get("run_id")
        if table_run_id != self.run_id:
            raise MixedRefreshError(
                f"{name} is from run {table_run_id}, but the customers are from run {self.run_id}."
            )
        return self.warehouse.read(name, version)


class DerivedLayers(Layers):
    """Tables derived lazily from raw extracts, so a query reads and cleans only the columns it needs."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: date):
        super().__init__(as_of)
        self.spark = spark
        self.data_dir = data_dir

    def _open(self, name: str) -> DataFrame:
        if name == CUSTOMERS.silver_table:
            return silver.customers(
                read_raw(self.spark, self.data_dir, CUSTOMERS), self.as_of
            )
        if name == SUBSCRIPTIONS.silver_table:
            return silver.subscriptions(
                read_raw(self.spark, self.data_dir, SUBSCRIPTIONS), self.as_of
            )
        if name == FEEDBACKS.silver_table:
            return silver.feedbacks(read_raw(self.spark, self.data_dir, FEEDBACKS))
        return GOLD_TABLES[name](self)

    def rereadable(self, df: DataFrame) -> DataFrame:
        return materialize(df)


def open_layers(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> Layers:
    """Open `data_dir`, which is either a refreshed warehouse or a directory of raw extracts."""
    warehouse = Warehouse(spark, data_dir)
    if not warehouse.exists(CUSTOMERS.silver_table):
        return DerivedLayers(spark, data_dir, as_of or DEFAULT_AS_OF)
    layers = StoredLayers(warehouse)
    if as_of not in (None, layers.as_of):
        raise DataError(f"{data_dir} was refreshed as of {layers.as_of}, not {as_of}.")
    return layers
