"""Log a model's metrics on held-out data and save them in a table alongside its output."""

import logging

from pyspark.sql import DataFrame

from hireledger.errors import NoTrainingDataError
from hireledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def require_examples(examples: DataFrame, model_name: str) -> DataFrame:
    if examples.isEmpty():
        raise NoTrainingDataError(f"{model_name} has no rows to learn from")
    return examples


def report_quality(warehouse: Warehouse, model_name: str, metrics: DataFrame) -> None:
    """Save a single row of metrics as `<model_name>_quality` and log it."""
    log.info(
        "%s: %s",
        model_name,
        warehouse.save(f"{model_name}_quality", metrics).first().asDict(),
    )
