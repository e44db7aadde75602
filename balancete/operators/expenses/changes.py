"""Apply a request log to the expense register and the configuration table.

Each request takes effect once, in `request_id` order. Ordering is resolved with aggregations and
joins instead of a row-by-row replay, so frequently edited ids stay cheap to process.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnull, lit, struct, when

from balancete.functions.columns import not_null
from balancete.operators.keyed import upsert_rows
from balancete.operators.ordering import assign_ids, highest_id, with_running_totals
from balancete.operators.skew import skew_join
from balancete.schemas import (
    EDITABLE_FIELDS,
    EXPENSE_FIELDS,
    PROCESSED,
    REGISTER_COLUMNS,
)
from balancete.session import materialize

ADD = "add"
UPDATE = "update"
DELETE = "delete"
GET = "get"
CONFIGURE = "configure"

_MAX_REQUEST_ID = 2**63 - 1


class ChangeResult(NamedTuple):
    """The updated table and the rejected requests after applying a request log."""

    table: DataFrame
    refused: DataFrame


def filter_by_operation(requests: DataFrame, *operations: str) -> DataFrame:
    """Filter requests to the given operations, without deduplicating."""
    return requests.filter(col("operacao").isin(*operations))


def extract_edits(requests: DataFrame) -> DataFrame:
    """Return updates and deletes as `id`, `deleted_by` (a request id) and `update` (a struct)."""
    is_delete = col("operacao") == DELETE
    return filter_by_operation(requests, UPDATE, DELETE).select(
        "id",
        when(is_delete, col("request_id")).alias("deleted_by"),
        when(~is_delete, struct("request_id", *EDITABLE_FIELDS)).alias("update"),
    )


def compact_edits(edits: DataFrame) -> DataFrame:
    """Keep the earliest delete and the latest update for each id.

    Compaction is unaffected by order and duplicates, and its output can be compacted again.
    """
    return edits.groupBy("id").agg(
        F.min("deleted_by").alias("deleted_by"), F.max("update").alias("update")
    )


def apply_edits(register_with_edits: DataFrame) -> DataFrame:
    """Apply updates to a register joined with the output of `compact_edits`.

    The result includes `last_request_id` and `deleted_by`. An update overwrites every editable
    field, even with null, but never changes the hash.
    """
    has_no_update = isnull("update")
    fields = [
        when(has_no_update, col(name)).otherwise(col(f"update.{name}")).alias(name)
        for name in EDITABLE_FIELDS
    ]
    last_request_id = col("update.request_id").alias("last_request_id")
    return register_with_edits.select(
        "id", *fields, "imagem_hash", last_request_id, "deleted_by"
    )


def find_rejected_edits(requests: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Return updates and deletes that match no active row in `known_ids` (`id`, `deleted_by`)."""
    edit_requests = filter_by_operation(requests, UPDATE, DELETE).select(
        "request_id", "operacao", "id"
    )
    id_validity = known_ids.select(
        "id", coalesce("deleted_by", lit(_MAX_REQUEST_ID)).alias("open_until")
    )
    reason = (
        when(isnull("id"), "missing_id")
        .when(isnull("open_until"), "unknown_id")
        .when(col("request_id") > col("open_until"), "already_deleted")
    )
    return (
        skew_join(edit_requests, id_validity, ["id"], "left")
        .select(*edit_requests.columns, reason.alias("reject_reason"))
        .filter(not_null("reject_reason"))
        .distinct()
    )


def _accepted_adds(adds: DataFrame, register_with_edits: DataFrame) -> DataFrame:
    """Return the request ids of adds with no hash and of the first add of each hash not in use."""
    existing_hashes = register_with_edits.groupBy("imagem_hash").agg(
        F.max(coalesce("deleted_by", lit(_MAX_REQUEST_ID))).alias("held_until")
    )
    adds_with_hash = adds.select("request_id", "imagem_hash").filter(
        not_null("imagem_hash")
    )
    first_valid_adds = (
        skew_join(adds_with_hash, existing_hashes, ["imagem_hash"], "left")
        .filter(isnull("held_until") | (col("request_id") > col("held_until")))
        .groupBy("imagem_hash")
        .agg(F.min("request_id").alias("request_id"))
    )
    adds_without_hash = adds.filter(isnull("imagem_hash"))
    return first_valid_adds.select("request_id").union(
        adds_without_hash.select("request_id")
    )


def apply_requests(register: DataFrame, requests: DataFrame) -> ChangeResult:
    """Apply add, update and delete requests to the register, without form validation.

    Updates and deletes affect only rows of the initial register that are not yet deleted. An add
    is rejected while an active row has the same hash. New rows are marked as processed and get the
    next available ids.
    """
    joined = materialize(
        register.join(compact_edits(extract_edits(requests)), "id", "left")
    )
    adds = (
        filter_by_operation(requests, ADD)
        .select("request_id", "operacao", *EXPENSE_FIELDS, "imagem_hash")
        .distinct()
    )
    new_ids = assign_ids(
        _accepted_adds(adds, joined), ["request_id"], highest_id(register)
    )
    inserted = adds.join(new_ids, "request_id").withColumn("status", lit(PROCESSED))
    rejected_adds = adds.join(new_ids, "request_id", "left_anti").select(
        "request_id", "operacao", lit("duplicate").alias("reject_reason")
    )
    remaining = apply_edits(joined).filter(isnull("deleted_by"))
    return ChangeResult(
        remaining.select(*REGISTER_COLUMNS).union(inserted.select(*REGISTER_COLUMNS)),
        find_rejected_edits(requests, joined).unionByName(
            rejected_adds, allowMissingColumns=True
        ),
    )


def register_history(register: DataFrame, requests: DataFrame) -> DataFrame:
    """Build the register's SCD Type 2 history, with the requests that open and close each version."""
    snapshot = register.select("id", *EDITABLE_FIELDS)
    changes = (
        filter_by_operation(requests, UPDATE, DELETE)
        .filter(not_null("id"))
        .select(*snapshot.columns, "request_id", "operacao")
        .distinct()
    )
    events = with_running_totals(
        changes.unionByName(snapshot, allowMissingColumns=True),
        ["id"],
        ["request_id"],
        version_no=lit(1),
        stored_rows=isnull("request_id").cast("int"),
        deletes=col("operacao").eqNullSafe(DELETE).cast("int"),
    )
    closing_events = events.filter(not_null("request_id")).selectExpr(
        "id",
        "version_no - 1 AS version_no",
        "request_id AS to_request",
        "operacao AS ended_by",
    )
    return (
        events.filter((col("stored_rows") > 0) & (col("deletes") == 0))
        .join(closing_events, ["id", "version_no"], "left")
        .select(
            "id",
            col("version_no").cast("int"),
            col("request_id").alias("from_request"),
            "to_request",
            "ended_by",
            *EDITABLE_FIELDS,
        )
    )


def _first_configuration_id(configurations: DataFrame) -> Column:
    return configurations.agg(coalesce(F.min("id"), lit(1))).scalar()


def configure(configurations: DataFrame, requests: DataFrame) -> ChangeResult:
    """Upsert the latest requested prompt into the first configuration row.

    `request_id` identifies the request that set a row. Requests without a prompt are rejected.
    """
    config_requests = filter_by_operation(requests, CONFIGURE)
    latest = (
        config_requests.filter(not_null("prompt")).orderBy(desc("request_id")).limit(1)
    )
    change = latest.select(
        _first_configuration_id(configurations).alias("id"), "prompt", "request_id"
    )
    existing = configurations.withColumn("request_id", lit(None).cast("bigint"))
    rejected = config_requests.filter(isnull("prompt")).select(
        "request_id", "operacao", lit("prompt_missing").alias("reject_reason")
    )
    return ChangeResult(upsert_rows(existing, change, ["id"]), rejected.distinct())
