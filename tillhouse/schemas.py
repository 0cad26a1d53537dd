"""Shared column names and sales record schemas."""

ROW_ORDER_COLUMN = "row_seq"
TRANSACTION_KEY = "transaction_key"
LABEL_COLUMN = "product_category_mapped"
CALENDAR_COLUMNS = ("year", "month", "day_of_week", "is_weekend")
FACT_MEASURES = ("gross_revenue", "rev_per_unit", "trend_for_product")

# Number of sales represented by an aggregated row.
SALES_COUNT_COLUMN = "n_sales"

# Fields of a point-of-sale record, excluding the transaction ID.
SALE_DETAILS_SCHEMA = {
    "transaction_date": "string",
    "transaction_time": "string",
    "transaction_qty": "double",
    "store_id": "bigint",
    "store_location": "string",
    "product_id": "bigint",
    "unit_price": "double",
    "product_category": "string",
    "product_type": "string",
    "product_detail": "string",
}
SALE_SCHEMA = {"transaction_id": "bigint", **SALE_DETAILS_SCHEMA}
RAW_SALE_SCHEMA = {ROW_ORDER_COLUMN: "bigint", **SALE_SCHEMA}
