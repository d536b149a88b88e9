"""Builders for small test ledgers and feeds. All names, amounts and responses are synthetic."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.sources.tables import DUMP_TABLES, FEED_RESPONSE, Table

SHOP_BACKEND_ID = 21
FIRST_FETCH_TS = datetime(2025, 1, 10)

DEFAULTS = {
    "ledger_setup": {"kind": "journal", "name": "Bank"},
    "partner": {"name": "Store", "is_customer": True, "is_supplier": False},
    "product": {"template_id": 1, "name": "Widget", "uom": "unit", "purchase_ok": True},
    "supplier_info": {"template_id": 1, "supplier_id": 1},
    "trade_order": {
        **{
            "kind": "sale",
            "name": "SO1",
            "partner_id": 1,
            "company": "JP01",
            "currency": "JPY",
        },
        **{"state": "sale", "is_cancelled": False, "journal_id": 1},
    },
    "order_line": {
        "order_id": 1,
        "product_id": 1,
        "name": "Line",
        "quantity": 1,
        "price_unit": 1,
    },
    "stock_move": {
        **{
            "product_id": 1,
            "company": "JP01",
            "state": "done",
            "quantity": 1,
            "partner_id": 1,
        },
        **{
            "picking_id": 1,
            "picking_state": "done",
            "group_id": 1,
            "direction": "outgoing",
        },
        **{
            "scheduled_ts": "2024-01-10",
            "move_lines": [{"state": "done", "qty_done": 1}],
        },
    },
    "invoice": {
        **{"type": "out_invoice", "state": "open", "company": "JP01", "partner_id": 1},
        **{"amount_total": 0, "currency": "JPY"},
    },
    "invoice_line": {
        "quantity": 1,
        "price_unit": 0,
        "price_subtotal": 0,
        "price_total": 0,
    },
    "payment": {
        **{
            "state": "posted",
            "payment_type": "inbound",
            "journal_id": 1,
            "partner_id": 1,
        },
        **{
            "payment_date": "2024-01-10",
            "amount": 0,
            "currency": "JPY",
            "create_ts": "2024-01-01",
        },
    },
    "feed_response": {"run_id": 1, "backend_id": SHOP_BACKEND_ID, "http_status": 200},
}


def write_rows(table: Table, rows: list[dict], path: Path | str) -> None:
    """Write rows to one Parquet file, filling in missing columns and coercing value types."""
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    rows_with_defaults = (DEFAULTS.get(table.name, {}) | row for row in rows)
    typed_rows = [_coerce_value(row, pa.struct(schema)) for row in rows_with_defaults]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), path)


def write_dump(folder: Path, **tables: list[dict]) -> str:
    """Write a dump, defaulting to one journal, one store and one product, each with id 1."""
    defaults = {name: [{"id": 1}] for name in ("ledger_setup", "partner", "product")}
    for table in (*DUMP_TABLES, FEED_RESPONSE):
        write_rows(
            table, (defaults | tables).get(table.name, []), table.path_in(str(folder))
        )
    return str(folder)


def table(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by the whitespace-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_response(id: int, entity: str, body: object, **columns: object) -> dict:
    """Build a response ``id`` minutes after the first fetch, JSON-encoding non-string bodies."""
    body_text = body if isinstance(body, str) or body is None else json.dumps(body)
    ingest_ts = FIRST_FETCH_TS + timedelta(minutes=id)
    return {
        "id": id,
        "entity": entity,
        "body": body_text,
        "ingest_ts": ingest_ts,
    } | columns


def make_supplier_record(id: int, number: int, **fields: object) -> dict:
    body = {
        "TORIHIKISAKI_ID": number,
        "TORIHIKISAKI_CD": f"S{number}",
        "TORIHIKISAKI_NAME": "Mill",
    }
    return make_response(id, "supplier", body | fields, external_id=str(number))


def make_item_record(id: int, number: int, **fields: object) -> dict:
    body = {"ITEM_ID": number, "ITEM_CD": f"I{number}", "ITEM_NAME": "Lamp"}
    return make_response(id, "item", body | fields, external_id=str(number))


def make_order_record(id: int, number: int, *lines: dict, **fields: object) -> dict:
    body = {
        "ORDER_NO": number,
        "ORDER_DISP_NO": f"W{number}",
        "SEND_DATE": "2025-01-10 09:00:00",
        "FREE_ITEM1": "T1",
        "order_details": list(lines),
    }
    return make_response(id, "order", body | fields, external_id=str(number))


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if value is None:
        return None
    if pa.types.is_struct(data_type):
        unknown_columns = set(value) - {field.name for field in data_type}
        assert not unknown_columns, f"no such columns: {unknown_columns}"
        return {
            field.name: _coerce_value(value.get(field.name), field.type)
            for field in data_type
        }
    if pa.types.is_list(data_type):
        return [_coerce_value(element, data_type.value_type) for element in value]
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(str(value))
    return date.fromisoformat(str(value)) if pa.types.is_date(data_type) else value
