"""Table schemas, declared as mappings from column name to Spark SQL type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

INVOICE_LINES: Schema = {
    "invoice": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "bigint",
    "invoice_ts": "timestamp_ntz",
    "price": "double",
    "customer_id": "bigint",
    "country": "string",
}
LINE_COLUMNS = tuple(INVOICE_LINES)

# Aliases for the invoice line and panel columns in files exported by other tools.
EXPORT_HEADERS = {
    "invoice": "Invoice",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_ts": "InvoiceDate",
    "price": "Price",
    "customer_id": "CustomerID",
    "country": "Country",
}
PANEL_HEADERS = {"stock_code": "StockCode", "sale_date": "date"}

INVOICE_ARRIVALS: Schema = {
    "arrival_id": "bigint",
    "batch_no": "int",
    "arrived_ts": "timestamp_ntz",
    **INVOICE_LINES,
}
EXPORT_FILES: Schema = {
    "file_id": "bigint",
    "file_name": "string",
    "delivered_ts": "timestamp_ntz",
    "header_line": "string",
    "expected_rows": "bigint",
}
EXPORT_LINES: Schema = {"file_id": "bigint", "line_no": "bigint", "line_text": "string"}
DEMAND_PANEL: Schema = {
    "stock_code": "string",
    "sale_date": "date",
    "quantity": "double",
}
PANEL_KEY = ("stock_code", "sale_date")
FORECAST_LOG: Schema = {
    "forecast_id": "bigint",
    "stock_code": "string",
    "sale_date": "date",
    "issued_ts": "timestamp_ntz",
    "pred_qty": "double",
}
SHOP_CLOSURES: Schema = {"closed_date": "date", "reason": "string"}

TABLES: Mapping[str, Schema] = {
    "invoice_lines": INVOICE_LINES,
    "invoice_arrivals": INVOICE_ARRIVALS,
    "export_files": EXPORT_FILES,
    "export_lines": EXPORT_LINES,
    "demand_panel": DEMAND_PANEL,
    "forecast_log": FORECAST_LOG,
    "shop_closures": SHOP_CLOSURES,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
