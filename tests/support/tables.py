"""Helpers to write and read test tables independently of the library's readers."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from balancete.schemas import HEADER_TABLE, ITEM_TABLE, TABLE_SCHEMAS

INPUT_TABLES = [
    name for name in TABLE_SCHEMAS if name not in (HEADER_TABLE, ITEM_TABLE)
]

NON_NULLABLE_COLUMNS = {
    "rh_ocorrencias": {"planilha"},
    "rh_bases": {"planilha"},
    "uploads": {"upload_id", "received_at"},
    "model_replies": {"reply_id", "upload_id", "service", "replied_at"},
    "invoice_register": {"id"},
    "api_requests": {"request_id", "received_at", "operacao"},
    "conversations": {"conv_id"},
}
UNIQUE_ROW_TABLES = {"uploads", "model_replies", "invoice_register"}
UNMODIFIED_TABLES = {
    "inbox_files",
    "analyst_questions",
    "analyst_sql",
    "configurations",
}
SKEWED_COLUMNS = {
    "nf_cabecalho": [
        ["cpf_cnpj_emitente", "cnpj_destinatario", "serie"],
        ["razao_social_emitente"],
    ],
    "nf_itens": [["chave_acesso"], ["descricao_produto", "unidade"]],
    "rh_ativos": [["matricula"]],
    "rh_ocorrencias": [["matricula"]],
    "uploads": [["content"]],
    "model_replies": [["upload_id"]],
    "invoice_register": [["cnpj", "data_emissao", "valor_total"], ["imagem_hash"]],
    "api_requests": [["id"], ["imagem_hash"]],
    "conversations": [["conv_id"]],
}


def create_arrow_table(rows, schema):
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples and a DDL schema."""
    column_names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        create_arrow_table([dict(zip(column_names, row)) for row in rows], schema),
        schema,
    )


def write_tables(folder, tables):
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, TABLE_SCHEMAS[name]),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def add_file(folder, name, rows):
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(create_arrow_table(rows, TABLE_SCHEMAS[name]), table_dir / file_name)


def stored_rows(folder, name):
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def connect_duckdb(folder):
    """Return a DuckDB connection with a view for each input table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def _corrupt_value(value, rng):
    if rng.random() > 0.04:
        return value
    if not isinstance(value, str):
        return None
    return rng.choice([None, "", "  ", f" {value} ", value.lower()])


def write_dirty_tables(source_dir, target_dir):
    """Copy the input tables, injecting corrupt values, duplicate rows and key skew."""
    rng = random.Random(7)
    for name in INPUT_TABLES:
        table = pq.read_table(Path(source_dir) / f"{name}.parquet")
        rows = table.to_pylist()
        if name == "api_requests":
            rows = list({row["request_id"]: row for row in rows}.values())
        for columns in SKEWED_COLUMNS.get(name, []):
            hot_key_row = rng.choice(
                [row for row in rows if all(row[column] for column in columns)]
            )
            for row in rng.sample(rows, len(rows) // 3):
                row.update({column: hot_key_row[column] for column in columns})
        if name not in UNMODIFIED_TABLES:
            nullable_columns = [
                column
                for column in table.column_names
                if column not in NON_NULLABLE_COLUMNS.get(name, ())
            ]
            for row in rows:
                row.update(
                    {
                        column: _corrupt_value(row[column], rng)
                        for column in nullable_columns
                    }
                )
            if name not in UNIQUE_ROW_TABLES:
                rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            Path(target_dir) / f"{name}.parquet",
        )
    return str(target_dir)
