"""Names and schemas of the tables that the jobs read and write."""

from __future__ import annotations

from collections.abc import Iterable

from balancete.functions.numbers import MONEY, QUANTITY, UNIT_PRICE

HEADER_TABLE = "notas_fiscais_cabecalho"
ITEM_TABLE = "notas_fiscais_itens"
REGISTER_TABLE = "invoice_register"

# Invoice header columns, in table order, mapped to their names in the source CSV files.
HEADER_SOURCE_NAMES = {
    "chave_acesso": "CHAVE DE ACESSO",
    "modelo": "MODELO",
    "serie": "SÉRIE",
    "numero": "NÚMERO",
    "natureza_operacao": "NATUREZA DA OPERAÇÃO",
    "data_emissao": "DATA EMISSÃO",
    "evento_mais_recente": "EVENTO MAIS RECENTE",
    "data_hora_evento": "DATA/HORA EVENTO MAIS RECENTE",
    "cpf_cnpj_emitente": "CPF/CNPJ Emitente",
    "razao_social_emitente": "RAZÃO SOCIAL EMITENTE",
    "inscricao_estadual_emitente": "INSCRIÇÃO ESTADUAL EMITENTE",
    "uf_emitente": "UF EMITENTE",
    "municipio_emitente": "MUNICÍPIO EMITENTE",
    "cnpj_destinatario": "CNPJ DESTINATÁRIO",
    "nome_destinatario": "NOME DESTINATÁRIO",
    "uf_destinatario": "UF DESTINATÁRIO",
    "indicador_ie_destinatario": "INDICADOR IE DESTINATÁRIO",
    "destino_operacao": "DESTINO DA OPERAÇÃO",
    "consumidor_final": "CONSUMIDOR FINAL",
    "presenca_comprador": "PRESENÇA DO COMPRADOR",
    "valor_nota_fiscal": "VALOR NOTA FISCAL",
}

# Item columns added to the shared header columns, mapped to their source names.
PRODUCT_SOURCE_NAMES = {
    "numero_produto": "NÚMERO PRODUTO",
    "descricao_produto": "DESCRIÇÃO DO PRODUTO/SERVIÇO",
    "codigo_ncm_sh": "CÓDIGO NCM/SH",
    "ncm_sh": "NCM/SH (TIPO DE PRODUTO)",
    "cfop": "CFOP",
    "quantidade": "QUANTIDADE",
    "unidade": "UNIDADE",
    "valor_unitario": "VALOR UNITÁRIO",
    "valor_total": "VALOR TOTAL",
}

HEADER_COLUMNS = tuple(HEADER_SOURCE_NAMES)
HEADER_ONLY_COLUMNS = ("evento_mais_recente", "data_hora_evento", "valor_nota_fiscal")
SHARED_COLUMNS = tuple(
    name for name in HEADER_COLUMNS if name not in HEADER_ONLY_COLUMNS
)
PRODUCT_COLUMNS = tuple(PRODUCT_SOURCE_NAMES)
ITEM_COLUMNS = SHARED_COLUMNS + PRODUCT_COLUMNS

INVOICE_COLUMNS = {HEADER_TABLE: HEADER_COLUMNS, ITEM_TABLE: ITEM_COLUMNS}
INVOICE_SOURCE_NAMES = HEADER_SOURCE_NAMES | PRODUCT_SOURCE_NAMES
RAW_INVOICE_TABLES = {HEADER_TABLE: "nf_cabecalho", ITEM_TABLE: "nf_itens"}

# All other invoice columns stay strings: keys, tax IDs and codes have significant leading zeros.
INVOICE_TYPES = {
    "data_emissao": "timestamp_ntz",
    "data_hora_evento": "timestamp_ntz",
    "valor_nota_fiscal": MONEY,
    "numero_produto": "int",
    "quantidade": QUANTITY,
    "valor_unitario": UNIT_PRICE,
    "valor_total": MONEY,
}

# Expense statuses: previewed only, saved, and manually confirmed.
CHECKING = "CHECKING"
PENDING = "PENDENTE"
PROCESSED = "PROCESSADO"

EXPENSE_FIELDS = ("tipo_despesa", "cnpj", "data_emissao", "valor_total")
EDITABLE_FIELDS = (*EXPENSE_FIELDS, "status")
REGISTER_COLUMNS = ("id", *EDITABLE_FIELDS, "imagem_hash")

EMPLOYEE_COLUMNS = ("matricula", "empresa", "titulo_do_cargo", "sindicato", "situacao")
OCCURRENCE_COLUMNS = (
    "matricula",
    "planilha",
    "data_admissao",
    "tipo_afastamento",
    "unnamed_3",
    "data_demissao",
    "comunicado_de_desligamento",
    "dias_ferias",
)
UNION_BASE_COLUMNS = ("planilha", "sindicato", "dias_uteis", "estado", "valor")


def _build_string_ddl(columns: Iterable[str]) -> str:
    return ", ".join(f"{name} string" for name in columns)


def build_typed_ddl(columns: Iterable[str]) -> str:
    """Return the DDL schema for the given columns of the typed invoice tables."""
    return ", ".join(f"{name} {INVOICE_TYPES.get(name, 'string')}" for name in columns)


REGISTER_SCHEMA = f"id bigint, {_build_string_ddl(REGISTER_COLUMNS[1:])}"

TABLE_SCHEMAS = {
    HEADER_TABLE: f"{build_typed_ddl(HEADER_COLUMNS)}, file_id bigint",
    ITEM_TABLE: f"{build_typed_ddl(ITEM_COLUMNS)}, file_id bigint",
    "nf_cabecalho": _build_string_ddl(HEADER_COLUMNS),
    "nf_itens": _build_string_ddl(ITEM_COLUMNS),
    "inbox_files": (
        "file_id bigint, feed string, file_name string, arrived_at timestamp_ntz, content binary"
    ),
    "rh_ativos": _build_string_ddl(EMPLOYEE_COLUMNS),
    "rh_ocorrencias": _build_string_ddl(OCCURRENCE_COLUMNS),
    "rh_bases": _build_string_ddl(UNION_BASE_COLUMNS),
    "uploads": (
        "upload_id bigint, received_at timestamp_ntz, file_name string, content_type string, "
        "content binary"
    ),
    "model_replies": (
        "reply_id bigint, upload_id bigint, service string, replied_at timestamp_ntz, "
        "http_status int, body string"
    ),
    REGISTER_TABLE: REGISTER_SCHEMA,
    "api_requests": (
        f"request_id bigint, received_at timestamp_ntz, operacao string, {REGISTER_SCHEMA}, "
        "prompt string"
    ),
    "configurations": "id bigint, prompt string",
    "analyst_questions": "question_id bigint, question string, model_sql string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "nf_digitadas": _build_string_ddl(HEADER_COLUMNS),
    "analyst_sql": "query_id bigint, title string, sql_text string",
}
