"""Streaming ingestion of invoice archives, deduplicated by content hash."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    lit,
    octet_length,
    sha2,
    xxhash64,
)

from balancete.functions.dates import month_start
from balancete.functions.numbers import money_sum
from balancete.operators.invoices.conform import conform
from balancete.operators.invoices.versions import INVOICE_KEY
from balancete.operators.keyed import select_by_id
from balancete.schemas import HEADER_TABLE, ITEM_TABLE, TABLE_SCHEMAS
from balancete.session import materialize, materialize_observed, run_concurrently
from balancete.sizes import repartition_if_small
from balancete.sources import invoice_csv
from balancete.sources.deliveries import INBOX_TABLE, filter_by_feed
from balancete.sources.tables import Warehouse
from balancete.streaming.batches import (
    BatchTable,
    FileStream,
    TriggerConfig,
    run_batches,
    read_table_stream,
)
from balancete.streaming.state import KeyIndex

_AMOUNT_COLUMNS = {HEADER_TABLE: "valor_nota_fiscal", ITEM_TABLE: "valor_total"}


class StreamingArchiveLoader:
    """Appends archives to the typed invoice tables, skipping content that is already loaded."""

    def __init__(self, output: Warehouse) -> None:
        self.tables = {
            name: BatchTable(output, name, TABLE_SCHEMAS[name])
            for name in _AMOUNT_COLUMNS
        }
        self.taken = KeyIndex(
            output, "taken_archives", "sha256 string, file_id bigint", "sha256"
        )
        self.quarantine = BatchTable(
            output, "archive_quarantine", invoice_csv.RECORD_SCHEMA
        )

    def load(self, archives: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's new archives, deduplicated by hash and decoded map-side."""
        hashed = archives.withColumn("sha256", sha2("content", 256))
        hashes, metrics = materialize_observed(
            hashed.select("sha256", "file_id", octet_length("content").alias("bytes")),
            size=coalesce(F.sum("bytes"), lit(0)),
        )
        unique_hashes = hashes.groupBy("sha256").agg(F.min("file_id").alias("file_id"))
        new_hashes = materialize(
            unique_hashes.join(
                self.taken.find(unique_hashes, batch_id), "sha256", "left_anti"
            )
        )
        # Individually delivered files can share an id, so use a composite key of id and hash.
        archive_key = xxhash64("file_id", "sha256").alias("identity")
        new_archives = select_by_id(
            hashed.select("*", archive_key),
            hashes.join(new_hashes, ["sha256", "file_id"]).select(archive_key),
            "identity",
        )
        records = invoice_csv.materialize_records(
            invoice_csv.parse_archive_records(
                repartition_if_small(new_archives, **metrics)
            )
        )
        writes = [
            partial(self.taken.add, new_hashes, batch_id),
            partial(
                self.quarantine.write,
                invoice_csv.get_rejected_records(records),
                batch_id,
            ),
        ]
        for name, table in self.tables.items():
            typed = conform(invoice_csv.get_valid_records(records, name))
            writes.append(partial(table.write, typed, batch_id))
        run_concurrently(archives.sparkSession, *writes)

    def monthly_summary(self) -> DataFrame:
        """Return the row count, invoice count and total amount per table and issue month."""
        headers, items = (
            self.tables[name]
            .read()
            .groupBy(
                lit(name).alias("table_name"),
                month_start("data_emissao").alias("issue_month"),
            )
            .agg(
                count("*").alias("row_count"),
                count_distinct(INVOICE_KEY).alias("invoice_count"),
                money_sum(amount_col).alias("total"),
            )
            for name, amount_col in _AMOUNT_COLUMNS.items()
        )
        return headers.union(items)


def invoice_archive_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append archives to the typed tables as they arrive, and return a summary of both tables.

    Reads the landing directory's inbox table if it exists, and individual files otherwise.
    """
    output = Warehouse(spark, output_dir)
    file_stream = None
    if Warehouse(spark, landing_dir).has(INBOX_TABLE):
        archives = filter_by_feed(
            read_table_stream(spark, landing_dir, INBOX_TABLE, pace), "nf_zip"
        )
    else:
        file_stream = FileStream(str(landing_dir), output, "overlooked_archives")
        archives = file_stream.rows(pace)
    loader = StreamingArchiveLoader(output)
    run_batches(
        archives, loader.load, output, "invoice_archives", pace, files=file_stream
    )
    return loader.monthly_summary()
