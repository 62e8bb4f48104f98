"""Schemas of the stored tables. The date partition column is stored only in the path."""

from collections.abc import Mapping

Schema = Mapping[str, str]

SALE_COLUMNS = (
    "id_transaccion",
    "ciudad",
    "monto_original",
    "moneda_origen",
    "fecha_transaccion",
)

# All staging columns are strings so that corrupt values survive ingestion and can be audited.
STAGING: Schema = dict.fromkeys((*SALE_COLUMNS, "ingestado_at"), "string")

VALID_SALES: Schema = dict.fromkeys(SALE_COLUMNS, "string") | {
    "monto_original": "double"
}

GOLD: Schema = {
    "id_transaccion": "string",
    "ciudad": "string",
    "monto_usd": "double",
    "fecha_compras": "string",
}

QUARANTINE: Schema = {
    "feed": "string",
    "file_id": "string",
    "line_no": "bigint",
    "raw_line": "string",
    "cause": "string",
}

AUDIT_TRAIL: Schema = {
    "feed": "string",
    "file_id": "string",
    "line_no": "bigint",
    "fate": "string",
    "id_transaccion": "string",
    "motivo_rechazo": "string",
    "monto_usd": "double",
    "kept_feed": "string",
    "kept_file_id": "string",
    "kept_line_no": "bigint",
}

RATE_LINES: Schema = {
    "line_no": "bigint",
    "codigo_moneda": "string",
    "pais": "string",
    "factor_usd": "double",
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


DEAD_LETTERS: Schema = {
    "raw_record": f"struct<{to_ddl(STAGING)}>",
    "motivo_rechazo": "string",
}
