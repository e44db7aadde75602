"""Parse invoices from simple five-column workbooks with one invoice per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    isnull,
    lit,
    size,
    when,
)

from balancete.functions.numbers import dot_decimal
from balancete.operators.skew import skew_join
from balancete.sources.workbooks import (
    get_cell_by_header,
    is_readable,
    get_rejected_workbooks,
)

# The invoice sheet and the column headers required in its first row.
SHEET_NAME = "Planilha1"
SHEET_COLUMNS = ("cnpj", "razao_social", "num_fiscal", "cpf_cnpj_cliente", "valor")


def conform_simple_invoices(sheet_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of `parse_workbook_rows` into invoices and rejected workbooks."""
    header_row = F.max(when(col("row_no") == 1, col("cells")))
    workbooks = (
        sheet_rows.filter(isnull("row_no") | (col("row_no") == 1))
        .groupBy("file_id", "file_name")
        .agg(
            coalesce(header_row, array()).alias("captions"),
            is_readable().alias("readable"),
        )
        .filter("readable")
        .withColumn("missing", array_except(lit(list(SHEET_COLUMNS)), "captions"))
    )
    valid_workbooks = workbooks.filter(size("missing") == 0).select(
        "file_id", "captions"
    )
    invoices = (
        skew_join(sheet_rows.filter(col("row_no") > 1), valid_workbooks, ["file_id"])
        .select(
            "file_id",
            "row_no",
            *[get_cell_by_header(name, "captions") for name in SHEET_COLUMNS],
        )
        .withColumn("valor", dot_decimal("valor"))
    )
    invalid_workbooks = workbooks.filter(size("missing") > 0).select(
        "file_id",
        "file_name",
        lit("missing_caption").alias("reject_reason"),
        array_join("missing", ", ").alias("detail"),
    )
    rejected = get_rejected_workbooks(sheet_rows).unionByName(
        invalid_workbooks, allowMissingColumns=True
    )
    return invoices, rejected
