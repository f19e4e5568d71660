"""Save fitted models, score with the saved copy, and write scores and quality reports to the warehouse."""

import logging
import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from revlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def publish(
    warehouse: Warehouse,
    table_name: str,
    model: PipelineModel,
    score_fn: Callable[[PipelineModel], DataFrame],
) -> DataFrame:
    """Save `model`, overwrite `table_name` with scores from the reloaded model, and return that table."""
    path = f"{warehouse.root}/_models/{table_name}-{uuid.uuid4().hex[:8]}"
    model.save(path)
    warehouse.replace(table_name, score_fn(PipelineModel.load(path)), model_path=path)
    return warehouse.read(table_name)


def load_model(warehouse: Warehouse, table_name: str) -> PipelineModel:
    """Load the model that produced `table_name`, for scoring new rows."""
    return PipelineModel.load(warehouse.version(table_name).notes["model_path"])


def save_quality_report(
    warehouse: Warehouse, table_name: str, metrics: DataFrame
) -> None:
    """Write a small metrics DataFrame to the table `<table_name>_quality` and log its rows."""
    warehouse.replace(f"{table_name}_quality", metrics)
    if log.isEnabledFor(logging.INFO):
        for row in warehouse.read(f"{table_name}_quality").collect():
            log.info("%s: %s", table_name, row.asDict())
