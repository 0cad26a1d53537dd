"""Streaming jobs over raw sales.

Sales can arrive weeks late and must still be counted, so no job uses a watermark. State that would
grow unbounded is kept in the target table instead of Spark's state store: each micro-batch writes
only its own rows, and the table's merge rule combines them with existing rows. The batch number is
committed with the rows, so replaying a batch after a restart is idempotent, and results do not depend
on batch boundaries or order.

Each function starts its query and returns it. Without an `interval`, the query processes the
available files and then stops.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.config import ELT, Conventions
from tillhouse.functions.dates import parse_hour, hour_start
from tillhouse.functions.measures import line_amount, line_revenue
from tillhouse.functions.numbers import finite_or_null
from tillhouse.operators.facts import build_store_sales, with_fact_columns
from tillhouse.operators.joins import materialize_with_stats
from tillhouse.operators.screening import (
    filter_accepted_sales,
    get_rejected_sales,
    with_rejection_reason,
    with_date_and_label,
)
from tillhouse.operators.signals import aggregate_daily_signal, with_signal
from tillhouse.plans import tables
from tillhouse.schemas import LABEL_COLUMN, ROW_ORDER_COLUMN
from tillhouse.sources.lake import Lake
from tillhouse.sources.merge import combined
from tillhouse.specs import MergeRule, TableSpec

WIDE_FACT = "live_fact_sales"
REJECTED_SALES = "quarantine_live_sales"
UNIQUE_SALES = "live_unique_sales"
DAILY_CATEGORY_REVENUE_TABLE = "live_daily_category_revenue"
HOURLY_STORE_REVENUE_TABLE = "live_hourly_store_revenue"
STORE_FAULTS_TABLE = "live_store_faults"


def maintain_wide_fact(
    lake: Lake,
    sales: DataFrame,
    readings: DataFrame,
    conventions: Conventions = ELT,
    interval: str | None = None,
) -> StreamingQuery:
    """Append accepted sales to the wide fact table and rejected sales to a quarantine table in a single release."""
    daily_signal = materialize_with_stats(
        aggregate_daily_signal(readings, conventions), "daily-signal"
    )
    batch_fact_spec = tables.build_wide_fact_spec(conventions)
    fact_spec = replace(
        batch_fact_spec,
        name=WIDE_FACT,
        columns={ROW_ORDER_COLUMN: "bigint", **batch_fact_spec.columns},
    )

    def append_batch(batch: DataFrame, batch_no: int) -> None:
        with _cached(
            with_rejection_reason(batch, conventions)
        ) as validated, lake.warehouse.release() as release:
            fact_rows = with_fact_columns(
                validated.filter(F.isnull("reason")), conventions
            )
            accepted = with_signal(fact_rows, daily_signal, conventions).select(
                *fact_spec.columns
            )
            rejected = get_rejected_sales(validated)
            release.create_if_absent(fact_spec)
            release.create_if_absent(TableSpec.like(REJECTED_SALES, rejected))
            if release.claim(WIDE_FACT, "stream", batch_no):
                release.append_all({WIDE_FACT: accepted, REJECTED_SALES: rejected})

    return _start_query(lake, WIDE_FACT, sales, append_batch, interval)


def maintain_deduplicated_sales(
    lake: Lake, sales: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate sales by `transaction_id`, keeping the earliest row regardless of arrival order.

    `n_seen` counts how many times each ID was received.
    """
    keyed_sales = sales.filter(F.isnotnull("transaction_id")).withColumn(
        "n_seen", F.lit(1).cast("bigint")
    )
    dedup_rule = MergeRule(
        ["transaction_id"],
        precedence=f"~{ROW_ORDER_COLUMN}",
        totals={"n_seen": "sum(n_seen)"},
    )
    spec = TableSpec.like(UNIQUE_SALES, keyed_sales, merge_rule=dedup_rule)
    return _start_query(
        lake, spec.name, keyed_sales, partial(_merge_batch, lake, spec), interval
    )


def maintain_daily_category_revenue(
    lake: Lake,
    sales: DataFrame,
    readings: DataFrame,
    conventions: Conventions = ELT,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain unrounded sales totals and search interest per day and label.

    The aggregate grows by only a few rows a day, so it stays in Spark's state store and each batch
    overwrites the table.
    """
    daily_signal = materialize_with_stats(
        aggregate_daily_signal(readings, conventions), "daily-signal"
    )
    totals = (
        filter_accepted_sales(sales, conventions)
        .groupBy("sale_date", LABEL_COLUMN)
        .agg(
            F.count("*").alias("n_transactions"),
            F.sum(finite_or_null(F.col("transaction_qty"))).alias("total_qty"),
            F.sum(line_revenue()).alias("daily_revenue"),
        )
    )

    def overwrite_mart(batch: DataFrame, _batch_no: int) -> None:
        mart = with_signal(batch, daily_signal, conventions).select(
            *batch.columns, "trend_for_product"
        )
        lake.warehouse.replace(TableSpec.like(DAILY_CATEGORY_REVENUE_TABLE, mart), mart)

    return _start_query(
        lake,
        DAILY_CATEGORY_REVENUE_TABLE,
        totals,
        overwrite_mart,
        interval,
        output_mode="complete",
    )


def maintain_hourly_store_revenue(
    lake: Lake, sales: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain transaction counts and revenue per store and event-time hour."""
    sales_with_hour = (
        build_store_sales(sales)
        .withColumn("hour", parse_hour(F.col("transaction_time")))
        .filter(F.isnotnull("hour"))
    )
    hourly_increments = sales_with_hour.select(
        "store_id",
        hour_start(F.col("sale_date"), F.col("hour")).alias("hour_start"),
        F.lit(1).cast("bigint").alias("n_transactions"),
        "revenue",
    )
    spec = _build_running_totals_spec(
        HOURLY_STORE_REVENUE_TABLE, hourly_increments, ["store_id", "hour_start"]
    )
    return _start_query(
        lake, spec.name, hourly_increments, partial(_merge_batch, lake, spec), interval
    )


def monitor_quality(
    lake: Lake,
    sales: DataFrame,
    conventions: Conventions = ELT,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain per-store counts of rows that fail data quality checks, and log each batch's counts once."""
    metric_conditions = {
        "n_rows": F.lit(True),
        "n_null_id": F.isnull("transaction_id"),
        "n_undated": F.isnull("sale_date"),
        "n_null_price": F.isnull(finite_or_null(F.col("unit_price"))),
        "n_null_qty": F.isnull(finite_or_null(F.col("transaction_qty"))),
        "n_negative_revenue": line_amount() < 0,
        "n_unmapped": F.isnull(LABEL_COLUMN),
    }
    flags = with_date_and_label(sales, conventions).select(
        "store_id",
        *(
            F.when(condition, 1).otherwise(0).cast("bigint").alias(name)
            for name, condition in metric_conditions.items()
        ),
    )
    spec = _build_running_totals_spec(STORE_FAULTS_TABLE, flags, ["store_id"])

    def record_batch_metrics(batch: DataFrame, batch_no: int) -> None:
        with _cached(combined(batch, spec.merge_rule)) as counts:
            _merge_batch(lake, spec, counts, batch_no)
            totals = (
                counts.agg(*(F.sum(name).alias(name) for name in metric_conditions))
                .fillna(0)
                .first()
                .asDict()
            )
        record = {
            "stage": "monitor",
            "status": "success",
            "batch_no": batch_no,
            "rows": totals.pop("n_rows"),
            **totals,
        }
        lake.log.append(record, record_id=f"{STORE_FAULTS_TABLE}-{batch_no:010d}")

    return _start_query(lake, spec.name, flags, record_batch_metrics, interval)


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for reuse within the block. Lost partitions are recomputed from the batch's source files."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _build_running_totals_spec(
    name: str, rows: DataFrame, keys: Sequence[str]
) -> TableSpec:
    sum_exprs = {
        column: f"sum({column})" for column in rows.columns if column not in keys
    }
    return TableSpec.like(name, rows, merge_rule=MergeRule(keys, totals=sum_exprs))


def _merge_batch(lake: Lake, spec: TableSpec, batch: DataFrame, batch_no: int) -> None:
    with lake.warehouse.release() as release:
        release.create_if_absent(spec)
        if release.claim(spec.name, "stream", batch_no):
            release.append(spec.name, combined(batch, spec.merge_rule))


def _start_query(
    lake: Lake,
    name: str,
    rows: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        rows.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", (lake.checkpoints / name).path).start()
