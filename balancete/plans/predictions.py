"""Storage for model predictions and their accuracy metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from balancete.operators.classifier import holdout_accuracy
from balancete.sources.tables import Warehouse

log = logging.getLogger(__name__)


def store_predictions(
    output: Warehouse, table_name: str, predictions: DataFrame
) -> DataFrame:
    """Write predictions, then save their holdout accuracy to `<table_name>_accuracy` and log it."""
    stored = output.overwrite(table_name, predictions)
    accuracy = output.overwrite(f"{table_name}_accuracy", holdout_accuracy(stored))
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", table_name, accuracy.first().asDict())
    return stored
