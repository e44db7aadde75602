"""Sliding-window metrics for document upload traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    window,
)

from balancete.functions.documents import document_kind
from balancete.sources.tables import Warehouse
from balancete.streaming.batches import TriggerConfig, run_batches, read_table_stream
from balancete.streaming.state import SnapshotTable

# State is four rows per hour regardless of volume, and each state partition writes files per batch.
STATE_PARTITIONS = 4

_MEASURES = ("upload_count", "total_bytes", "empty_count")
_TRAFFIC_SCHEMA = (
    "period_start timestamp_ntz, kind string, upload_count bigint, total_bytes bigint, "
    "empty_count bigint"
)


def aggregate_hourly_traffic(uploads: DataFrame) -> DataFrame:
    """Count uploads, bytes and empty files per one-hour tumbling window and document kind."""
    size_bytes = coalesce(octet_length("content"), lit(0))
    return uploads.groupBy(
        window("received_at", "1 hour").alias("hour"),
        document_kind("content_type").alias("kind"),
    ).agg(
        count("*").alias("upload_count"),
        F.sum(size_bytes).alias("total_bytes"),
        count_if(size_bytes == 0).alias("empty_count"),
    )


def aggregate_sliding_traffic(
    hourly_traffic: DataFrame, period_hours: int
) -> DataFrame:
    """Roll hourly totals up into windows that slide by one hour, avoiding a per-upload fan-out."""
    sliding_window = window(col("hour.start"), f"{period_hours} hours", "1 hour")
    return (
        hourly_traffic.groupBy(sliding_window.alias("period"), "kind")
        .agg(*[F.sum(name).alias(name) for name in _MEASURES])
        .select(col("period.start").alias("period_start"), "kind", *_MEASURES)
    )


def upload_traffic_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    *,
    period_hours: int = 6,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain sliding-window counts of uploads, bytes and empty files per document kind."""
    output = Warehouse(spark, output_dir)
    traffic = SnapshotTable(output, "upload_traffic", _TRAFFIC_SCHEMA)

    def publish(hourly_traffic: DataFrame, batch_id: int) -> None:
        traffic.publish(aggregate_sliding_traffic(hourly_traffic, period_hours))

    hourly_traffic = aggregate_hourly_traffic(
        read_table_stream(spark, landing_dir, "uploads", pace)
    )
    settings = {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
    run_batches(
        hourly_traffic, publish, output, "upload_traffic", pace, "complete", settings
    )
    return traffic.current()
