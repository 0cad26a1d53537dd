"""Incrementally apply late and corrected sales to a stored ELT star schema.

Only changed fact rows are written. The stored fact table is scanned for their keys. If there are too
many keys to broadcast, the fact table is prefiltered on them so that only candidate rows are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.config import ELT, Conventions
from tillhouse.operators import dimensions
from tillhouse.operators.constraints import enforce_constraints
from tillhouse.operators.facts import with_fact_columns
from tillhouse.operators.joins import (
    MaterializedTable,
    lookup,
    materialize_with_stats,
    split_by_keys,
)
from tillhouse.operators.screening import with_rejection_reason
from tillhouse.operators.signals import with_signal
from tillhouse.plans import tables
from tillhouse.plans.late_data import get_latest_records
from tillhouse.plans.tables import DIM_CATEGORY, DIM_DATE, ELT_FACT
from tillhouse.schemas import TRANSACTION_KEY, LABEL_COLUMN
from tillhouse.scratch import write_copy
from tillhouse.sources.lake import Lake
from tillhouse.sources.store import Release
from tillhouse.specs import TableSpec

FACT_CHANGES = TableSpec(
    "fact_sales_changes",
    {"delivery": "string", TRANSACTION_KEY: "string", "change_kind": "string"},
)

_CHANGE_KINDS = ("inserted", "updated", "deleted")
_VALUE_COLUMNS = [name for name in ELT_FACT.columns if name != TRANSACTION_KEY]


def apply_corrections(
    lake: Lake, delivery: DataFrame, delivery_name: str, conventions: Conventions = ELT
) -> None:
    """Idempotently apply a delivery's latest record per ID to the star schema and log the changes in `FACT_CHANGES`.

    Valid records are upserted into the fact table, and rejected records delete the matching fact row.
    New dates and labels are appended to the dimensions, preserving existing rows and IDs. Deliveries take
    effect in the order they are applied. Key constraints are validated before anything is published.
    """
    dim_signal_spec = tables.build_dim_signal_daily_spec(conventions)
    with lake.log.stage(
        "load", delivery=delivery_name
    ) as log_record, lake.warehouse.release() as release:
        log_record.update({f"rows_{kind}": 0 for kind in _CHANGE_KINDS})
        if not release.claim(ELT_FACT.name, delivery_name):
            return
        latest_sales = with_fact_columns(
            with_rejection_reason(get_latest_records(delivery), conventions),
            conventions,
        )
        corrections = write_copy(
            with_signal(latest_sales, release.read(dim_signal_spec.name), conventions),
            "corrections",
        )
        keys = materialize_with_stats(
            corrections.rows.select(TRANSACTION_KEY), "corrected-keys"
        )
        valid_sales = corrections.rows.filter(F.isnull("reason"))
        _extend_dimensions(release, valid_sales, conventions)
        dim_category = materialize_with_stats(
            release.read(DIM_CATEGORY.name), "dimension"
        )
        changes = _compute_fact_changes(
            _read_fact_rows_by_key(release, keys),
            dimensions.with_category_id(valid_sales, dim_category),
        )
        release.create_if_absent(FACT_CHANGES)
        change_log = changes.rows.select(
            F.lit(delivery_name).alias("delivery"), TRANSACTION_KEY, "change_kind"
        )
        release.append_all(
            {
                FACT_CHANGES.name: change_log,
                ELT_FACT.name: changes.rows.drop("change_kind"),
            }
        )
        # Materialize once, or every constraint check would merge the stored fact table with its changes again.
        corrected_fact = write_copy(
            _read_fact_rows_by_key(release, keys), "corrected-rows"
        )
        enforce_constraints(
            [ELT_FACT, DIM_DATE, DIM_CATEGORY, dim_signal_spec],
            lambda name: (
                corrected_fact.rows if name == ELT_FACT.name else release.read(name)
            ),
        )
        log_record.update(
            {f"rows_{kind}": changes.totals[kind] for kind in _CHANGE_KINDS},
            rows=changes.n_rows,
        )
        for temp_table in (corrections, keys, dim_category, changes, corrected_fact):
            temp_table.discard()


def read_corrected_fact(lake: Lake, delivery_name: str) -> DataFrame:
    """Return the fact table with each row's date, label and `change_kind` for the given delivery."""
    release = lake.warehouse.current()
    changes = (
        release.read(FACT_CHANGES.name)
        .filter(F.col("delivery") == delivery_name)
        .drop("delivery")
    )
    fact = release.read(ELT_FACT.name)
    change_log = materialize_with_stats(changes, "changes")
    if change_log.is_small:
        joined = fact.join(change_log.join_side, TRANSACTION_KEY, "left")
    else:
        candidates, unmatched = split_by_keys(
            fact, change_log.rows.select(TRANSACTION_KEY)
        )
        joined = candidates.join(
            change_log.join_side, TRANSACTION_KEY, "left"
        ).unionByName(unmatched, allowMissingColumns=True)
    joined = lookup(joined, release.read(DIM_DATE.name), ["date_key"])
    joined = lookup(joined, release.read(DIM_CATEGORY.name), ["product_category_id"])
    leading_columns = [TRANSACTION_KEY, "date_key", "sale_date", *DIM_CATEGORY.columns]
    remaining_columns = [name for name in _VALUE_COLUMNS if name not in leading_columns]
    return joined.select(
        *leading_columns,
        *remaining_columns,
        F.coalesce("change_kind", F.lit("unchanged")).alias("change_kind"),
    )


def _read_fact_rows_by_key(release: Release, keys: MaterializedTable) -> DataFrame:
    """Return the current fact rows matching the given keys."""
    fact = release.read(ELT_FACT.name)
    if not keys.is_small:
        fact, _ = split_by_keys(fact, keys.rows)
    return fact.join(keys.join_side, TRANSACTION_KEY, "left_semi")


def _extend_dimensions(
    release: Release, valid_sales: DataFrame, conventions: Conventions
) -> None:
    dates = dimensions.date_dimension(valid_sales, conventions.week_start)
    new_dates = dates.join(release.read(DIM_DATE.name), "date_key", "left_anti")
    dim_category = release.read(DIM_CATEGORY.name)
    max_id = dim_category.agg(F.max("product_category_id")).first()[0] or 0
    new_categories = dimensions.build_category_dimension(
        valid_sales.select(LABEL_COLUMN)
        .distinct()
        .join(dim_category, LABEL_COLUMN, "left_anti")
    )
    rekeyed_categories = new_categories.withColumn(
        "product_category_id", F.col("product_category_id") + max_id
    )
    release.append_all(
        {DIM_DATE.name: new_dates, DIM_CATEGORY.name: rekeyed_categories}
    )


def _compute_fact_changes(
    existing: DataFrame, incoming: DataFrame
) -> MaterializedTable:
    """Compute the inserts, updates and deletes from `existing` to `incoming`. Tombstones keep only their key and old `date_key`."""
    old, new = F.col("old"), F.col("new")
    joined = existing.select(
        TRANSACTION_KEY, F.struct(*_VALUE_COLUMNS).alias("old")
    ).join(
        incoming.select(TRANSACTION_KEY, F.struct(*_VALUE_COLUMNS).alias("new")),
        TRANSACTION_KEY,
        "full",
    )
    change_kind = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    values = {name: new[name] for name in _VALUE_COLUMNS} | {
        "date_key": F.coalesce(new["date_key"], old["date_key"])
    }
    changes = (
        joined.filter(~F.equal_null(old, new))
        .withColumns({**values, "change_kind": change_kind})
        .drop("old", "new")
    )
    return materialize_with_stats(
        changes,
        "fact-changes",
        **{kind: F.count_if(F.col("change_kind") == kind) for kind in _CHANGE_KINDS},
    )
