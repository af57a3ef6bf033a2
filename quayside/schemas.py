"""Schemas for the inputs and core tables, as ordered `{name: SQL type}` mappings."""

Schema = dict[str, str]

FILE_LINE_SCHEMA: Schema = {
    "file_name": "string",
    "line_no": "bigint",
    "line": "string",
}

# The fields of a sales export, in file order.
SALES_SCHEMA: Schema = {
    "row_id": "bigint",
    "order_id": "string",
    "order_date": "string",
    "ship_date": "string",
    "ship_mode": "string",
    "customer_id": "string",
    "customer_name": "string",
    "segment": "string",
    "country": "string",
    "city": "string",
    "state": "string",
    "postal_code": "string",
    "region": "string",
    "product_id": "string",
    "category": "string",
    "sub_category": "string",
    "product_name": "string",
    "sales": "double",
}
REJECTED_LINE_SCHEMA: Schema = FILE_LINE_SCHEMA | {"reason": "string"}

# Streaming job input (one row per message delivery) and output tables.
DELIVERY_SCHEMA: Schema = {
    "message_id": "bigint",
    "payload": "binary",
    "publish_time": "timestamp",
    "delivered_at": "timestamp",
}
STREAMED_SALE_SCHEMA: Schema = {"product": "string", "sales": "double"}
STORED_MESSAGE_SCHEMA: Schema = {
    "message_id": "bigint",
    "publish_time": "timestamp",
} | STREAMED_SALE_SCHEMA
LATE_SALE_SCHEMA: Schema = STORED_MESSAGE_SCHEMA | {"delivered_at": "timestamp"}
DEAD_LETTER_SCHEMA: Schema = {"raw_message": "string", "error": "string"}
WINDOW_TOTAL_SCHEMA: Schema = {"window_end": "string", "total_sales": "double"}

# Warehouse schemas: four data tables, overwritten by each landed batch, and the audit log.
CUSTOMERS_SCHEMA: Schema = {
    "customer_id": "bigint",
    "name": "string",
    "email": "string",
    "region": "string",
    "signup_date": "date",
    "is_premium": "boolean",
}
PRODUCTS_SCHEMA: Schema = {
    "product_id": "bigint",
    "product_name": "string",
    "category": "string",
    "unit_price": "double",
    "stock_qty": "bigint",
}
ORDERS_SCHEMA: Schema = {
    "order_id": "bigint",
    "customer_id": "bigint",
    "order_date": "date",
    "status": "string",
    "payment_method": "string",
    "total_amount": "double",
}
ORDER_ITEMS_SCHEMA: Schema = {
    "item_id": "bigint",
    "order_id": "bigint",
    "product_id": "bigint",
    "quantity": "bigint",
    "unit_price": "double",
    "line_total": "double",
}
WAREHOUSE_TABLES: dict[str, Schema] = {
    "customers": CUSTOMERS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "orders": ORDERS_SCHEMA,
    "order_items": ORDER_ITEMS_SCHEMA,
}
LOAD_LOG_SCHEMA: Schema = {
    "run_id": "string",
    "file_name": "string",
    "gcs_uri": "string",
    "table_name": "string",
    "status": "string",
    "rows_loaded": "bigint",
    "error_message": "string",
    "started_at": "timestamp",
    "completed_at": "timestamp",
    "duration_sec": "double",
    "triggered_by": "string",
}

CUSTOMER_FEED_SCHEMA: Schema = {
    "file_name": "string",
    "row_no": "bigint",
    "exported_at": "timestamp",
} | CUSTOMERS_SCHEMA
BUCKET_EVENT_SCHEMA: Schema = {
    "event_id": "bigint",
    "bucket_name": "string",
    "object_name": "string",
    "event_type": "string",
    "size_bytes": "bigint",
    "event_time": "timestamp",
    "delivered_at": "timestamp",
}
FOLDER_ENTRY_SCHEMA: Schema = {
    "file_path": "string",
    "is_dir": "boolean",
    "modified_at": "timestamp",
    "content": "binary",
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for DataFrame readers and CREATE TABLE."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
