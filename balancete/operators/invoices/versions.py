"""Deduplicate invoice headers, keeping the latest version of each invoice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, upper, when

from balancete.operators.keyed import last_per_key

INVOICE_KEY = "chave_acesso"

# Order versions by event time. The other columns are tie-breakers for deterministic results.
VERSION_ORDER = (
    "data_hora_evento",
    "evento_mais_recente",
    "valor_nota_fiscal",
    "data_emissao",
    "uf_emitente",
)


def is_cancelled() -> Column:
    """Return whether a header's latest event is a cancellation. The result is never null."""
    return coalesce(upper("evento_mais_recente").startswith("CANCELAMENTO"), lit(False))


def get_latest_versions(headers: DataFrame) -> DataFrame:
    """Return the latest header per access key, with a `cancelled` flag and a `versions` count."""
    valid_headers = headers.filter(col(INVOICE_KEY).isNotNull())
    latest = last_per_key(
        valid_headers, [INVOICE_KEY], VERSION_ORDER, versions=count("*")
    )
    return latest.select(
        *headers.columns, is_cancelled().alias("cancelled"), "versions"
    )


def get_latest_billing(headers: DataFrame) -> DataFrame:
    """Run `get_latest_versions` on only the key and ordering columns to reduce shuffle size."""
    return get_latest_versions(headers.select(INVOICE_KEY, *VERSION_ORDER))


def merge_deliveries(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming headers into the existing ones with a single shuffle.

    Either input may contain duplicate keys. `outcome` is 'kept' (no incoming row), 'inserted',
    'updated', or 'stale' (the incoming event is not strictly newer).
    """
    columns = existing.columns
    combined = existing.withColumn("is_stored", lit(True)).unionByName(
        incoming.select(*columns, lit(False).alias("is_stored"))
    )
    event_time, *tie_breakers = VERSION_ORDER
    merged = last_per_key(
        combined.filter(col(INVOICE_KEY).isNotNull()),
        [INVOICE_KEY],
        [event_time, "is_stored", *tie_breakers],
        in_both=F.min("is_stored") != F.max("is_stored"),
    )
    outcome = (
        when(col("is_stored") & col("in_both"), "stale")
        .when(col("is_stored"), "kept")
        .when(col("in_both"), "updated")
        .otherwise("inserted")
    )
    return merged.select(*columns, outcome.alias("outcome"))
