"""Job and data quality metrics from the run logs of multiple sites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.json_fields import (
    json_array_elements,
    json_boolean,
    json_string,
    json_string_array,
    get_json_field,
)
from tillhouse.operators.columns import with_columns_evaluated_once
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.log_lines import audit_columns, parse_log_lines
from tillhouse.operators.quantiles import grouped_quantiles, value_histogram
from tillhouse.schemas import ROW_ORDER_COLUMN
from tillhouse.scratch import materialize


def deduplicate_log_records(lines: DataFrame) -> DataFrame:
    """Return parsed log records with their `dq_rules`, keeping the first occurrence of each line per site."""
    unique_lines = lines.groupBy("site", "line_text").agg(
        F.min(ROW_ORDER_COLUMN).alias(ROW_ORDER_COLUMN)
    )
    return (
        parse_log_lines(unique_lines)
        .filter(F.isnull("reason"))
        .select(*audit_columns(), "record.dq_rules")
    )


def stage_summary(lines: DataFrame) -> DataFrame:
    """Return run and failure counts, median and maximum duration, and latest status per site and stage."""
    keys = ["site", "stage"]
    records = materialize(
        deduplicate_log_records(lines).select(
            *keys, ROW_ORDER_COLUMN, "logged_at", "exec_seconds", "status"
        ),
        "runs",
    )
    medians = grouped_quantiles(
        value_histogram(records, keys, F.col("exec_seconds")),
        keys,
        {"median_seconds": 0.5},
    )
    totals = records.groupBy(*keys).agg(
        F.count("*").alias("n_records"),
        F.count_if(F.col("status") == "failed").alias("n_failed"),
        F.max("exec_seconds").alias("max_seconds"),
        F.max("logged_at").alias("last_logged_at"),
        F.max_by("status", F.struct("logged_at", ROW_ORDER_COLUMN)).alias(
            "last_status"
        ),
    )
    return join_null_safe(totals, medians, keys, "left").select(
        *keys,
        "n_records",
        "n_failed",
        "median_seconds",
        "max_seconds",
        "last_logged_at",
        "last_status"
    )


def rule_history(lines: DataFrame, stage: str = "transform") -> DataFrame:
    """Return check and failure counts and the last failure time per site, data quality rule and target."""
    check = F.col("check")
    target = get_json_field(check, "target")
    fields = {
        "rule": json_string(get_json_field(check, "rule")),
        "target": F.coalesce(
            json_string(target), F.array_join(json_string_array(target), ",")
        ),
        "ok": json_boolean(get_json_field(check, "ok")),
    }
    return (
        deduplicate_log_records(lines)
        .filter(F.col("stage") == stage)
        .select(
            "site",
            "logged_at",
            F.explode(json_array_elements(F.col("dq_rules"))).alias("check"),
        )
        .transform(with_columns_evaluated_once, fields)
        .dropna(subset=["rule", "ok"])
        .groupBy("site", "rule", "target")
        .agg(
            F.count("*").alias("n_checks"),
            F.count_if(~F.col("ok")).alias("n_failed"),
            F.max(F.when(~F.col("ok"), F.col("logged_at"))).alias("last_failed_at"),
        )
    )
