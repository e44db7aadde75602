"""Streaming ingestion of expense documents, deduplicated by content hash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from balancete.functions.numbers import dot_decimal
from balancete.operators.expenses import intake
from balancete.operators.expenses.documents import with_kind_and_hash
from balancete.operators.keyed import select_by_id
from balancete.plans.inputs import build_document_reader
from balancete.schemas import EDITABLE_FIELDS, REGISTER_SCHEMA, REGISTER_TABLE
from balancete.services import Model, recorded_replies
from balancete.services.recorded import VISION
from balancete.session import materialize, materialize_observed, run_concurrently
from balancete.sources.deliveries import files_as_uploads
from balancete.sources.tables import Warehouse
from balancete.streaming.batches import (
    BEFORE_FIRST_BATCH,
    BatchTable,
    FileStream,
    TriggerConfig,
    run_batches,
    read_table_stream,
)
from balancete.streaming.state import BatchState, KeyIndex

_REJECT_SCHEMA = (
    "upload_id bigint, imagem_hash string, reject_reason string, detail string"
)


class StreamingIntake:
    """Appends each micro-batch of uploads to a copy of the initial expense register."""

    def __init__(
        self, source: Warehouse, output: Warehouse, model: Model | None = None
    ) -> None:
        self._source, self._model = source, model
        self.register = BatchTable(
            output, REGISTER_TABLE, f"{REGISTER_SCHEMA}, upload_id bigint"
        )
        self.rejected = BatchTable(output, "rejected_uploads", _REJECT_SCHEMA)
        self.hashes = KeyIndex(
            output, "hashes", "imagem_hash string, id bigint", "imagem_hash"
        )
        self._last_id = BatchState(output, "last_id", "id bigint")
        initial = self.register.write_once(
            source.read_or_empty(REGISTER_TABLE), BEFORE_FIRST_BATCH
        )
        self.hashes.start_with(initial.select("imagem_hash", "id"))

    def _logged_replies(
        self, ids: DataFrame, first: int | None, last: int | None
    ) -> Model:
        replies = self._source.read("model_replies").filter(
            col("upload_id").between(first, last)
        )
        return recorded_replies(replies.join(ids, "upload_id", "left_semi"), VISION)

    def take(self, uploads: DataFrame, batch_id: int) -> None:
        """Ingest one micro-batch, reloading the prompt so that changes apply without a restart."""
        spark = self._source.spark
        hashes, id_bounds = materialize_observed(
            with_kind_and_hash(uploads).select("upload_id", "imagem_hash"),
            first=F.min("upload_id"),
            last=F.max("upload_id"),
        )
        ids = hashes.select("upload_id")
        model = self._model or self._logged_replies(ids, **id_bounds)
        reader = build_document_reader(spark, self._source.folder, model)
        existing_hashes = materialize(
            self.hashes.find(hashes.select("imagem_hash").distinct(), batch_id)
        )
        entries = intake.build_model_entries(
            select_by_id(uploads, ids, "upload_id"), existing_hashes, reader
        )
        used_ids = (
            (self._last_id if batch_id else self.hashes).before(batch_id).select("id")
        )
        deduplicated = intake.deduplicate_and_assign_ids(entries, used_ids, "upload_id")
        new_rows = intake.to_register_rows(deduplicated, "upload_id")
        last_id = used_ids.union(new_rows.select("id")).agg(F.max("id").alias("id"))
        rejected = intake.rejected_entries(deduplicated)
        run_concurrently(
            spark,
            lambda: self.register.write(new_rows, batch_id),
            lambda: self.hashes.add(new_rows.select("imagem_hash", "id"), batch_id),
            lambda: self._last_id.write(last_id, batch_id),
            lambda: self.rejected.write(
                rejected.drop("kind", *EDITABLE_FIELDS), batch_id
            ),
        )

    def added(self) -> DataFrame:
        """Return the rows added by the stream, each with its source `upload_id`."""
        new_rows = self.register.read().filter(col("batch_id") != BEFORE_FIRST_BATCH)
        typed = new_rows.withColumn("valor_total", dot_decimal("valor_total"))
        return typed.select("imagem_hash", "id", "upload_id", *EDITABLE_FIELDS)


def intake_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    model: Model | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest documents as a stream and return all rows added to the initial register.

    Reads the landing directory's `uploads` table if it exists, and individual files otherwise.
    """
    landing = Warehouse(spark, landing_dir or data_dir)
    output = Warehouse(spark, output_dir).apart_from(data_dir)
    file_stream = None
    if landing.has("uploads"):
        uploads = read_table_stream(spark, landing.folder, "uploads", pace)
    else:
        file_stream = FileStream(landing.folder, output, "overlooked_uploads")
        uploads = files_as_uploads(file_stream.rows(pace))
    processor = StreamingIntake(Warehouse(spark, data_dir), output, model)
    run_batches(uploads, processor.take, output, "intake", pace, files=file_stream)
    return processor.added()
