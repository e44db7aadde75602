"""Aggregate daily revenue by state, handling late, duplicate, corrected and cancelled invoices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    regexp_extract,
    struct,
)

from balancete.functions.columns import not_null
from balancete.functions.numbers import MONEY_TOTAL, money_sum_or_zero, plain_integer
from balancete.operators.invoices.conform import conform
from balancete.operators.invoices.versions import (
    INVOICE_KEY,
    VERSION_ORDER,
    is_cancelled,
)
from balancete.schemas import build_typed_ddl
from balancete.session import materialize, materialize_observed, run_concurrently
from balancete.sources.tables import Warehouse
from balancete.streaming.batches import TriggerConfig, run_batches, read_table_stream
from balancete.streaming.state import BatchHistory, SnapshotTable

_VERSION_TYPE = f"struct<{build_typed_ddl(VERSION_ORDER)}>"
_VERSION_SCHEMA = f"{INVOICE_KEY} string, version {_VERSION_TYPE}, key_month int"
_TOTAL_SCHEMA = (
    f"issue_day date, uf_emitente string, invoice_count bigint, revenue {MONEY_TOTAL}"
)


def _extract_key_month() -> Column:
    """Extract the year and month from the access key, used to prune the version history.

    The value depends only on the key, so a malformed key reduces pruning but never loses a match.
    """
    year_month = regexp_extract(
        INVOICE_KEY, r"\A\d\d(\d\d(?:0[1-9]|1[0-2]))\d{38}\z", 1
    )
    return coalesce(plain_integer(year_month), lit(0))


class DailyRevenue:
    """Daily totals, updated incrementally from the invoices whose latest version changed."""

    def __init__(self, output: Warehouse) -> None:
        self.versions = BatchHistory(
            output, "versions", _VERSION_SCHEMA, [INVOICE_KEY], "key_month"
        )
        self.totals = SnapshotTable(output, "daily_revenue", _TOTAL_SCHEMA)

    def update(self, headers_df: DataFrame, batch_id: int) -> None:
        """Apply a batch of typed headers, adding new versions and retracting superseded ones."""
        changes_df = materialize(self._newer_versions(headers_df, batch_id))
        deltas_df = (
            changes_df.selectExpr(
                "stack(2, version, 1, replaced, -1) AS (counted, sign)"
            )
            .select("counted.*", "sign")
            .filter(not_null("data_emissao") & ~is_cancelled())
            .selectExpr(
                "date(data_emissao)", "uf_emitente", "sign", "sign * valor_nota_fiscal"
            )
        )
        totals_df = (
            self.totals.before(batch_id)
            .union(deltas_df)
            .groupBy("issue_day", "uf_emitente")
            .agg(
                F.sum("invoice_count").alias("invoice_count"),
                money_sum_or_zero("revenue").alias("revenue"),
            )
        )
        run_concurrently(
            headers_df.sparkSession,
            lambda: self.versions.add(changes_df.drop("replaced"), batch_id),
            lambda: self.totals.write(
                totals_df.filter(col("invoice_count") > 0), batch_id
            ),
        )

    def _newer_versions(self, headers_df: DataFrame, batch_id: int) -> DataFrame:
        incoming_df, metrics = materialize_observed(
            headers_df.filter(not_null(INVOICE_KEY))
            .groupBy(INVOICE_KEY)
            .agg(F.max(struct(*VERSION_ORDER)).alias("version"))
            .withColumn("key_month", _extract_key_month()),
            months=collect_set("key_month"),
        )
        existing_df = (
            self.versions.before(batch_id)
            .filter(col("key_month").isin(list(metrics["months"])))
            .join(incoming_df, INVOICE_KEY, "left_semi")
            .groupBy(INVOICE_KEY)
            .agg(F.max("version").alias("replaced"))
        )
        is_newer = isnull("replaced") | (col("version") > col("replaced"))
        return incoming_df.join(existing_df, INVOICE_KEY, "left").filter(is_newer)


def daily_revenue_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain daily revenue by issuer state from a stream of raw invoice headers."""
    output = Warehouse(spark, output_dir)
    revenue = DailyRevenue(output)
    raw_df = read_table_stream(spark, landing_dir, "nf_cabecalho", pace)
    headers_df = conform(raw_df.select(INVOICE_KEY, *VERSION_ORDER))
    run_batches(headers_df, revenue.update, output, "daily_revenue", pace)
    return revenue.totals.current()
