"""Parsing of run logs stored as rows of `row_seq`, `site` and a JSON `line_text`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_iso_timestamp
from tillhouse.functions.json_fields import (
    json_integer,
    json_number,
    parse_json_object,
    json_string,
    json_string_array,
)
from tillhouse.functions.logic import first_match
from tillhouse.operators.columns import with_columns_evaluated_once
from tillhouse.schemas import ROW_ORDER_COLUMN

_FIELDS = (
    "stage",
    "timestamp",
    "exec_seconds",
    "status",
    "message",
    "rows",
    "params.geo",
    "params.keywords",
    "tables_loaded.fact_sales",
    "tables.raw_sales.rows",
    "dq_rules",
)


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into `record`, setting a rejection `reason` unless it is one JSON object with a string `stage`."""
    rejection_reason = first_match(
        [
            ("not_json_object", F.isnull("record")),
            ("no_stage", F.isnull(json_string(F.col("record.stage")))),
        ]
    )
    return with_columns_evaluated_once(
        lines, {"record": parse_json_object(F.col("line_text"), _FIELDS)}
    ).withColumn("reason", rejection_reason)


def audit_columns() -> list[Column]:
    """Return the typed audit columns for `parse_log_lines` output. Missing or wrongly typed fields become null."""
    record = F.col("record")
    return [
        F.col(ROW_ORDER_COLUMN),
        F.col("site"),
        json_string(record["stage"]).alias("stage"),
        parse_iso_timestamp(json_string(record["timestamp"])).alias("logged_at"),
        json_number(record["exec_seconds"]).alias("exec_seconds"),
        json_string(record["status"]).alias("status"),
        json_string(record["message"]).alias("message"),
        json_integer(record["rows"]).alias("n_rows"),
        json_string(record["params"]["geo"]).alias("geo"),
        json_string_array(record["params"]["keywords"]).alias("keywords"),
        json_integer(record["tables_loaded"]["fact_sales"]).alias("fact_rows"),
        json_integer(record["tables"]["raw_sales"]["rows"]).alias("raw_sales_rows"),
    ]
