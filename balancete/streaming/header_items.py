"""Join invoice item and header streams, with no limit on how late either side may arrive.

Since rows never expire, Spark's stream-stream join would keep all of them in executor state.
They are stored in a table instead, and each batch reads only the issue months it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, struct

from balancete.functions.columns import not_null
from balancete.functions.dates import month_start
from balancete.operators.invoices.conform import conform
from balancete.operators.skew import many_to_many_join
from balancete.schemas import build_typed_ddl
from balancete.session import materialize_observed, run_concurrently
from balancete.sources.tables import Warehouse
from balancete.streaming.batches import (
    BatchTable,
    TriggerConfig,
    run_batches,
    read_table_stream,
)
from balancete.streaming.state import BatchHistory

JOIN_KEY = ("chave_acesso", "data_emissao")
HEADER_FIELDS = ("evento_mais_recente", "valor_nota_fiscal")
ITEM_FIELDS = ("numero_produto", "codigo_ncm_sh", "valor_total")

_ARRIVAL_SCHEMA = (
    f"{build_typed_ddl(JOIN_KEY)}, header struct<{build_typed_ddl(HEADER_FIELDS)}>, "
    f"item struct<{build_typed_ddl(ITEM_FIELDS)}>, issue_month date"
)


def arrivals(headers_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Union typed headers and items into one stream, with a `header` or `item` struct per row."""
    df = headers_df.select(
        *JOIN_KEY, struct(*HEADER_FIELDS).alias("header")
    ).unionByName(
        items_df.select(*JOIN_KEY, struct(*ITEM_FIELDS).alias("item")),
        allowMissingColumns=True,
    )
    return df.filter(not_null(*JOIN_KEY)).withColumn(
        "issue_month", month_start("data_emissao")
    )


def _join_items_to_headers(
    item_source_df: DataFrame, header_source_df: DataFrame
) -> DataFrame:
    items_df = item_source_df.select(*JOIN_KEY, "item").filter(not_null("item"))
    headers_df = header_source_df.select(*JOIN_KEY, "header").filter(not_null("header"))
    return many_to_many_join(items_df, headers_df, JOIN_KEY).select(
        *JOIN_KEY, "header.*", "item.*"
    )


class HeaderItemJoin:
    """An incremental join that emits each header-item pair in the batch of its later row."""

    def __init__(self, output: Warehouse) -> None:
        self.arrived = BatchHistory(
            output, "arrivals", _ARRIVAL_SCHEMA, JOIN_KEY, "issue_month"
        )
        schema = build_typed_ddl([*JOIN_KEY, *HEADER_FIELDS, *ITEM_FIELDS])
        self.pairs = BatchTable(output, "header_item_pairs", schema)

    def extend(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store a batch from `arrivals` and append the newly matched header-item pairs."""
        new_df, metrics = materialize_observed(
            batch_df, months=collect_set("issue_month")
        )
        history_df = self.arrived.before(batch_id).filter(
            col("issue_month").isin(list(metrics["months"]))
        )
        pairs_df = _join_items_to_headers(new_df, new_df.unionByName(history_df)).union(
            _join_items_to_headers(history_df, new_df)
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.arrived.add(new_df, batch_id),
            lambda: self.pairs.write(pairs_df, batch_id),
        )


def header_item_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Join raw header and item streams on access key and issue time, emitting each pair once."""
    output = Warehouse(spark, output_dir)
    join_state = HeaderItemJoin(output)
    headers_df = conform(read_table_stream(spark, landing_dir, "nf_cabecalho", pace))
    items_df = conform(read_table_stream(spark, landing_dir, "nf_itens", pace))
    run_batches(
        arrivals(headers_df, items_df), join_state.extend, output, "header_items", pace
    )
    return join_state.pairs.read().drop("batch_id")
