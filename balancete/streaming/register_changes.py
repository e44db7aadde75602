"""Streaming merge of register updates and deletes that may be late, out of order or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    greatest,
    isnull,
    least,
    lit,
    shiftright,
    struct,
    when,
)

from balancete.functions.columns import not_null
from balancete.operators.expenses import changes
from balancete.schemas import (
    EDITABLE_FIELDS,
    REGISTER_COLUMNS,
    REGISTER_SCHEMA,
    REGISTER_TABLE,
)
from balancete.session import materialize_observed, run_concurrently
from balancete.sources.tables import STATE_FOLDER, Warehouse, read_table
from balancete.streaming.batches import (
    BatchTable,
    TriggerConfig,
    run_batches,
    read_table_stream,
)
from balancete.streaming.state import BatchHistory

ROWS_PER_RANGE = 1_000_000

_STORED_SCHEMA = f"{REGISTER_SCHEMA}, last_request_id bigint, id_range bigint"
_TOMBSTONE_SCHEMA = "id bigint, deleted_by bigint, id_range bigint"
_VERSION_SCHEMA = f"{REGISTER_SCHEMA}, last_request_id bigint, deleted_by bigint"
_REJECT_SCHEMA = "request_id bigint, operacao string, id bigint, reject_reason string"


class StreamingRegister:
    """The register, partitioned by id range. A batch reads and overwrites only affected partitions.

    Tombstones are stored separately so that a late update gets the correct reject reason.
    """

    def __init__(
        self, initial: DataFrame, output: Warehouse, rows_per_range: int
    ) -> None:
        self._output = output
        self.merged = BatchTable(output, "merged_expenses", _VERSION_SCHEMA)
        self.refused = BatchTable(output, "refused_changes", _REJECT_SCHEMA)
        self.deleted = BatchHistory(
            output, "deletions", _TOMBSTONE_SCHEMA, ["id"], "id_range"
        )

        state = output.subfolder(STATE_FOLDER)
        if state.has("id_ranges"):
            self._range = shiftright(
                "id", state.read("id_ranges", "bits int").first().bits
            )
            output.settle_partitions(REGISTER_TABLE)
        else:
            min_id, max_id, id_count = initial.agg(
                F.min("id"), F.max("id"), count("id")
            ).first()
            bits = (
                min(
                    ((max_id - min_id + 1) * rows_per_range // id_count).bit_length(),
                    63,
                )
                if id_count
                else 63
            )
            self._range = shiftright("id", bits)
            metadata_cols = {
                "last_request_id": lit(None).cast("bigint"),
                "id_range": self._range,
            }
            output.overwrite(
                REGISTER_TABLE,
                _rebalance_by_id_range(initial.withColumns(metadata_cols)),
                "id_range",
            )
            state.overwrite("id_ranges", output.spark.sql(f"SELECT {bits} AS bits"))

    def _stored(self) -> DataFrame:
        return self._output.read(REGISTER_TABLE, _STORED_SCHEMA)

    def merge(self, requests: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of requests into the current state of the affected rows.

        The merged rows go to a write-ahead log first, so a batch that is interrupted while
        overwriting partitions applies the same changes on retry.
        """
        edits, metrics = materialize_observed(
            changes.compact_edits(changes.extract_edits(requests)),
            ranges=collect_set(self._range),
        )
        affected_ranges = list(metrics["ranges"])
        partition_filter = col("id_range").isin(affected_ranges)
        stored = self._stored().filter(partition_filter)
        tombstones = self.deleted.before(batch_id).filter(partition_filter)
        existing = stored.unionByName(tombstones, allowMissingColumns=True)
        last_update = struct(
            col("last_request_id").alias("request_id"), *EDITABLE_FIELDS
        )
        matched = existing.join(
            edits.withColumnRenamed("deleted_by", "deletion"), "id"
        ).select(
            *REGISTER_COLUMNS,
            least("deleted_by", "deletion").alias("deleted_by"),
            greatest(when(not_null("last_request_id"), last_update), "update").alias(
                "update"
            ),
        )
        merged = self.merged.write_once(changes.apply_edits(matched), batch_id)
        merged = merged.withColumn("id_range", self._range)

        active = merged.filter(isnull("deleted_by")).drop("deleted_by")
        partition_rows = _rebalance_by_id_range(
            stored.join(merged, "id", "left_anti").unionByName(active)
        )
        batch_tombstones = merged.filter(not_null("deleted_by")).select(
            *tombstones.columns
        )
        run_concurrently(
            requests.sparkSession,
            lambda: self._output.overwrite_partitions(
                REGISTER_TABLE, partition_rows, "id_range", affected_ranges
            ),
            lambda: self.deleted.add(batch_tombstones, batch_id),
            lambda: self.refused.write(
                changes.find_rejected_edits(requests, merged), batch_id
            ),
        )

    def current(self) -> DataFrame:
        """Return the current register, with the `last_request_id` of each row."""
        return self._stored().drop("id_range")


def _rebalance_by_id_range(df: DataFrame) -> DataFrame:
    return df.hint("rebalance", "id_range")


def register_changes_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    rows_per_range: int = ROWS_PER_RANGE,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Merge streamed updates and deletes into the register with exactly-once, in-order semantics.

    After every micro-batch, the output directory holds the current register for batch jobs to read.
    """
    output = Warehouse(spark, output_dir).apart_from(data_dir)
    register = StreamingRegister(
        read_table(spark, data_dir, REGISTER_TABLE), output, rows_per_range
    )
    requests = read_table_stream(spark, landing_dir or data_dir, "api_requests", pace)
    run_batches(requests, register.merge, output, "register_changes", pace)
    return register.current()
