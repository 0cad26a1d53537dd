"""Test analytics that SQL cannot express against brute-force results, error bounds or holdout data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    fetch_sql_rows,
    create_df,
    create_sales_df,
    collect_tuples,
)
from tillhouse.analytics import (
    demand,
    forecast,
    labels,
    outliers,
    resends,
    sections,
    segments,
    signal_pulls,
    sketches,
)
from tillhouse.config import CONTENT_COLUMNS
from tillhouse.functions.dates import parse_mixed_date
from tillhouse.functions.text import normalize_text
from tillhouse.queries import (
    cleaning,
    elt_sql,
    inputs,
    inputs_sql,
    insights,
    insights_sql,
    profiling,
    quality,
)


def group_rows(rows, n_keys):
    groups = defaultdict(list)
    for row in rows:
        groups[row[:n_keys]].append(row[n_keys:])
    return groups


def brute_force_resend_groups(rows):
    """Find connected components of (row_seq, id, *content) rows by breadth-first search over shared keys."""
    keys_by_row = {
        row[0]: [key for key in (row[1:2], row[2:]) if None not in key] for row in rows
    }
    rows_by_key = group_rows(
        [(key, row_seq) for row_seq, keys in keys_by_row.items() for key in keys], 1
    )
    assignments = {}
    for start in sorted(keys_by_row):
        group = [] if start in assignments else [start]
        for row_seq in group:
            group += [
                neighbour
                for key in keys_by_row[row_seq]
                for (neighbour,) in rows_by_key.pop((key,), [])
            ]
        assignments |= dict.fromkeys(group, (start, len(set(group))))
    return [(row_seq, *assignment) for row_seq, assignment in assignments.items()]


def test_resend_groups_match_graph_search(spark, data_dir):
    rows = fetch_sql_rows(
        f"SELECT row_seq, transaction_id, {', '.join(CONTENT_COLUMNS)} FROM raw_sales",
        data_dir,
    )
    assert_same_rows(
        collect_tuples(quality.link_resent_sales(spark, data_dir)),
        brute_force_resend_groups(rows),
    )


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_long_resend_chain_forms_one_group_and_null_keys_do_not_match(spark):
    chain = [
        {"transaction_id": n // 2, "product_id": (n + 1) // 2}
        for n in np.random.default_rng(1).permutation(3000)
    ]
    null_key_rows = [{"transaction_id": None, "store_location": None}] * 2
    actual = collect_tuples(
        resends.link_resends(create_sales_df(spark, chain + null_key_rows))
    )
    assert Counter(row[1:] for row in actual) == {
        (1, 3000): 3000,
        (3001, 1): 1,
        (3002, 1): 1,
    }


@pytest.mark.parametrize("max_amounts_per_task", [outliers.MAX_AMOUNTS_PER_TASK, 75])
def test_outlier_trimming_matches_python_reference(
    spark, data_dir, max_amounts_per_task
):
    amounts = fetch_sql_rows(
        f"SELECT store_id, price * qty AS x FROM ({inputs_sql.PARSED_SALES}) WHERE x IS NOT NULL",
        data_dir,
    )
    expected = []
    for (store,), values in group_rows(amounts, 1).items():
        history = [np.ravel(values)]
        while len(history) < 2 or len(history[-1]) < len(history[-2]):
            inliers = history[-1]
            q1, q3 = np.quantile(inliers, [0.25, 0.75])
            history.append(
                inliers[
                    (inliers >= q1 - 1.5 * (q3 - q1))
                    & (inliers <= q3 + 1.5 * (q3 - q1))
                ]
            )
        expected.append(
            (
                store,
                len(values),
                len(history) - 2,
                len(inliers),
                inliers.min(),
                inliers.max(),
                inliers.mean(),
            )
        )
    trimmed = outliers.trim_outliers_iteratively(
        inputs.sales(spark, data_dir), max_amounts_per_task=max_amounts_per_task
    )
    assert_same_rows(collect_tuples(trimmed), expected)


def test_regression_matches_numpy_least_squares(spark, data_dir):
    daily_rows = fetch_sql_rows(
        f"""SELECT store_id, product_category_mapped, {inputs_sql.CATEGORY_SIGNAL}, is_weekend, sum(gross_revenue), sale_date
        FROM ({elt_sql.ACCEPTED_SALES}) WHERE store_id IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    expected = []
    for key, rows in group_rows(daily_rows, 2).items():
        observed = np.array(
            [(1, *row[:3]) for row in rows if row[0] is not None]
        ).reshape(-1, 4)
        design = observed[:, :3]
        outcome = observed[:, 3]
        fit = [None] * 4
        if len(observed) and np.linalg.matrix_rank(design) == 3:
            weights = np.linalg.lstsq(design, outcome)[0]
            fit = [
                *weights,
                (
                    1 - np.mean((outcome - design @ weights) ** 2) / outcome.var()
                    if np.ptp(outcome)
                    else None
                ),
            ]
        expected.append((*key, len(observed), *fit))
    assert_same_rows(
        collect_tuples(insights.fit_revenue_on_signal(spark, data_dir)),
        expected,
        tolerance=1e-7,
    )


@pytest.mark.parametrize(
    ("days", "fit"),
    [
        ([5, 6, 7], (3, None, None, None, None)),
        ([20], (0, None, None, None, None)),
        ([4, 5, 6], (3, 3.0, 0.0, 0.0, None)),
    ],
    ids=["interest follows the weekend", "no reading", "constant revenue"],
)
def test_degenerate_fits(spark, readings, days, fit):
    series = readings.union(
        create_df(spark, [("2024-01-04", 10, 1, 1, 1)], **dict(readings.dtypes))
    )
    sales = create_sales_df(
        spark, [{"transaction_date": f"1/{day}/2024"} for day in days]
    )
    assert collect_tuples(demand.fit_revenue_on_signal(sales, series)) == [
        (1, "coffee", *fit)
    ]


@pytest.mark.parametrize(
    "max_readings_per_task", [signal_pulls.MAX_READINGS_PER_TASK, 60]
)
def test_stitched_levels_reproduce_observed_totals(
    spark, data_dir, max_readings_per_task
):
    pulls = inputs.read_table(spark, data_dir, "trend_pulls")
    stitched = group_rows(
        collect_tuples(
            signal_pulls.stitch_pulls(
                pulls, max_readings_per_task=max_readings_per_task
            )
        ),
        2,
    )
    positive_readings_sql = f"""SELECT geo, keyword, pull_id, trend_date, reading
        FROM ({insights_sql.PULL_READINGS}) WHERE reading > 0"""
    series = group_rows(fetch_sql_rows(positive_readings_sql, data_dir), 2)
    assert stitched.keys() == series.keys()
    for key, readings in series.items():
        level_by_day = {day: value for day, _, _, value in stitched[key]}
        fitted, observed, segment_by_day = (
            Counter(),
            Counter(),
            {day: {day} for day in level_by_day},
        )
        for pull in group_rows(readings, 1).values():
            scale = sum(value for _, value in pull) / sum(
                level_by_day[day] for day, _ in pull
            )
            fitted.update({day: scale * level_by_day[day] for day, _ in pull})
            observed.update(dict(pull))
            merged_segment = set().union(*(segment_by_day[day] for day, _ in pull))
            segment_by_day |= dict.fromkeys(merged_segment, merged_segment)
        assert dict(fitted) == pytest.approx(dict(observed), rel=1e-7)
        counts = Counter(day for _, day, _ in readings)
        assert sorted(row[:3] for row in stitched[key]) == sorted(
            (day, min(segment_by_day[day]), n) for day, n in counts.items()
        )
        assert all(
            max(level_by_day[day] for day in days) == 100
            for days in segment_by_day.values()
        )


def test_stitching_recovers_true_series_from_long_chain_with_minimal_overlap(spark):
    rng = np.random.default_rng(2)
    true_series = rng.integers(1, 50, 1201)
    first_day = date(2020, 1, 1)
    rows = [
        (
            pull_id,
            "US-NY",
            first_day + timedelta(days=day),
            int(true_series[day] * scale),
        )
        for pull_id, scale in enumerate(rng.integers(1, 40, 300))
        for day in range(4 * pull_id, 4 * pull_id + 5)
    ]
    pulls = create_df(
        spark, rows, pull_id="bigint", geo="string", trend_date="date", tea="int"
    )
    levels = (
        signal_pulls.stitch_pulls(pulls, ["tea"]).orderBy("trend_date").select("level")
    )
    assert np.ravel(collect_tuples(levels)) == pytest.approx(
        100 * true_series / true_series.max(), rel=1e-6
    )


def test_segments_are_stable_and_outperform_top_category_baseline(spark, data_dir):
    rows = sorted(collect_tuples(insights.segment_stores(spark, data_dir)))
    share_exprs = ", ".join(
        f"avg((product_category_mapped = '{label}')::INT)"
        for label in ("coffee", "bakery", "tea", "chocolate")
    )
    category_mix_sql = f"SELECT store_id, {share_exprs} FROM ({elt_sql.ACCEPTED_SALES}) WHERE store_id IS NOT NULL GROUP BY 1"
    assert_same_rows(
        [row[:5] for row in rows], fetch_sql_rows(category_mix_sql, data_dir)
    )
    profiles = np.array([row[1:5] for row in rows])
    segment_ids = np.array([row[5] for row in rows])
    assert list(dict.fromkeys(segment_ids)) == [1, 2, 3, 4]

    distances = np.array(
        [
            np.linalg.norm(profiles - profiles[segment_ids == n].mean(axis=0), axis=1)
            for n in range(1, 5)
        ]
    )
    assert (
        distances[segment_ids - 1, range(len(rows))] <= distances.min(axis=0) + 1e-4
    ).all()

    def compute_inertia(groups):
        return sum(
            profiles[groups == n].var(axis=0).sum() * (groups == n).sum()
            for n in set(groups)
        )

    assert compute_inertia(segment_ids) <= compute_inertia(
        profiles[:, [1, 0, 3, 2]].argmax(axis=1)
    )
    assert (
        sorted(
            collect_tuples(
                segments.segment_stores(inputs.sales(spark, data_dir).repartition(5))
            )
        )
        == rows
    )


def test_stores_with_same_category_mix_share_a_segment(spark):
    products_by_store = {
        5: ["Latte", "Latte", "Scone"],
        3: ["Latte"],
        9: ["Latte"] * 4 + ["Scone"] * 2,
    }
    sales = create_sales_df(
        spark,
        [
            {"store_id": store, "product_type": item}
            for store, items in products_by_store.items()
            for item in items
        ],
    )
    assert sorted(
        collect_tuples(segments.segment_stores(sales).select("store_id", "segment"))
    ) == [(3, 1), (5, 2), (9, 2)]


def test_backtest_reports_actuals_and_baseline_for_every_known_store(spark, data_dir):
    revenue = {
        (store, day): amount
        for store, day, amount in fetch_sql_rows(insights_sql.STORE_DAYS, data_dir)
    }
    holdout_start = max(day for _, day in revenue) - timedelta(days=27)
    expected = [
        (
            store,
            holdout_start + timedelta(days=n),
            *(
                revenue.get((store, holdout_start + timedelta(days=offset)), 0.0)
                for offset in (n, n % 7 - 7)
            ),
        )
        for store in {store for store, day in revenue if day < holdout_start}
        for n in range(28)
    ]
    rows = collect_tuples(insights.forecast_store_revenue(spark, data_dir))
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row[4] < math.inf for row in rows)


def test_forecast_outperforms_baseline_without_holdout_leakage(
    spark, lake, medium_data
):
    sales = inputs.sales(spark, medium_data)
    readings = inputs.read_signal(spark, medium_data)
    rows = sorted(collect_tuples(forecast.backtest(lake, sales, readings)))
    actual, baseline, predicted = np.array([row[2:] for row in rows]).T
    assert abs(predicted - actual).sum() < 0.8 * abs(baseline - actual).sum()

    is_holdout = parse_mixed_date(F.col("transaction_date")) >= min(
        row[1] for row in rows
    )
    perturbed_sales = sales.withColumn(
        "unit_price", F.when(is_holdout, 999.0).otherwise(F.col("unit_price"))
    ).repartition(3)
    assert [
        row[4]
        for row in sorted(
            collect_tuples(forecast.backtest(lake, perturbed_sales, readings))
        )
    ] == list(predicted)


def test_forecast_is_robust_to_one_outlier_day(spark, lake, large_data):
    skewed_date = F.when(F.col("row_seq") % 3 == 0, "3/4/2024").otherwise(
        F.col("transaction_date")
    )
    sales = inputs.sales(spark, large_data).withColumn("transaction_date", skewed_date)
    errors = forecast.forecast_errors(
        forecast.backtest(lake, sales, inputs.read_signal(spark, large_data))
    ).first()
    assert errors.forecast_error < 0.8 * errors.baseline_error


def test_predicts_masked_categories(spark, medium_data):
    sales = inputs.sales(spark, medium_data).withColumn(
        "truth", normalize_text(F.col("product_category"))
    )
    # Mask the category for entire products so the model has to generalise from other product names.
    masked_sales = sales.withColumn(
        "product_category",
        F.when(F.col("product_id") % 7 > 0, F.col("product_category")),
    )
    predictions = collect_tuples(
        sections.predict_missing_categories(masked_sales)
        .join(sales, "row_seq")
        .select("predicted_category", "truth")
    )
    assert (
        len(predictions)
        == masked_sales.filter(
            normalize_text(F.col("product_category")).isNull()
        ).count()
    )
    assert (
        np.mean(
            [predicted == expected for predicted, expected in predictions if expected]
        )
        > 0.97
    )


def test_category_prediction_with_missing_features_or_labels(spark):
    blank = {
        "product_category": "\xa0 ",
        "product_type": None,
        "product_detail": "",
        "unit_price": math.nan,
    }
    scone = {"product_type": "Cream scone", "product_detail": "Plain scone"}
    long_detail = {
        "product_category": None,
        "product_type": "Fruit scone",
        "product_detail": "scone, small " * 999,
    }
    sales = create_sales_df(
        spark,
        [
            blank,
            long_detail,
            {},
            {"product_category": " HOT\xa0 CUPS"},
            {**scone, "product_category": "Oven"},
        ],
    )
    assert sorted(collect_tuples(sections.predict_missing_categories(sales))) == [
        (1, "hot cups"),
        (2, "oven"),
    ]
    assert collect_tuples(
        sections.predict_missing_categories(create_sales_df(spark, [blank]))
    ) == [(1, None)]


def test_suggests_most_specific_term_without_false_positives(spark):
    product_counts = {
        ("Hot Cups", "Latte cup"): 20,
        ("Hot Cups", "Flat White cup"): 3,
        ("Teas", "White tea"): 9,
        ("Kitchen", "Soup cup"): 6,
        ("Kitchen", "Steak pie"): 9,
        ("Branded", "Flat cap"): 9,
    }
    rows = [
        {"product_category": category, "product_type": name}
        for (category, name), n in product_counts.items()
        for _ in range(n)
    ]
    suggestions = labels.suggest_terms(create_sales_df(spark, rows)).select(
        "rule_set", "term", "suggested_label", "n_rows", "revenue"
    )
    assert collect_tuples(suggestions) == [
        (rule_set, "flat white", "coffee", 3, 9.0) for rule_set in ("elt", "etl")
    ]


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    measures_sql = f"""SELECT store_id, price AS unit_price, qty AS transaction_qty, price * qty AS line_revenue
        FROM ({inputs_sql.PARSED_SALES})"""
    values = group_rows(
        fetch_sql_rows(
            f"FROM (UNPIVOT ({measures_sql}) ON COLUMNS(* EXCLUDE (store_id))) ORDER BY 3",
            data_dir,
        ),
        2,
    )
    rows = collect_tuples(profiling.approx_measure_quantiles(spark, data_dir))
    assert Counter(row[:2] for row in rows) == dict.fromkeys(values, 4)
    for store, measure, pct, n, estimate in rows:
        ordered = np.ravel(values[store, measure])
        rank = n * pct / 100
        tolerance = 0.001 * n + 1
        assert n == len(ordered)
        assert (
            ordered[max(math.floor(rank - tolerance), 1) - 1]
            <= estimate
            <= ordered[min(math.ceil(rank + tolerance), n) - 1]
        )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = fetch_sql_rows(
        f"""SELECT period, count(*), count(DISTINCT transaction_id)
        FROM (SELECT *, unnest([sale_date::VARCHAR, strftime(sale_date, '%Y-%m'), 'all']) AS period
            FROM ({inputs_sql.PARSED_SALES}) WHERE sale_date IS NOT NULL AND transaction_id IS NOT NULL)
        GROUP BY 1 ORDER BY 1""",
        data_dir,
    )
    estimated = collect_tuples(
        profiling.approx_distinct_transactions(spark, data_dir)
        .drop("grain")
        .orderBy("period")
    )
    assert estimated == [
        (period, n_rows, pytest.approx(n_ids, rel=0.05, abs=3))
        for period, n_rows, n_ids in exact
    ]


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = """CASE WHEN id % 200 = 0 THEN 'é' WHEN id % 200 = 1 AND id < 150000 THEN 'rare'
        WHEN id % 2 = 0 THEN 'É' ELSE string(id) END"""
    df = (
        spark.range(200000)
        .selectExpr(f"{name_expr} AS name")
        .union(create_df(spark, [("",), (None,)] * 999, name="string"))
    )
    actual = sorted(collect_tuples(sketches.approx_frequent_values(df, "name")))
    assert actual == [
        ("É", pytest.approx(99000, abs=100), 200000),
        ("é", pytest.approx(1000, abs=100), 200000),
    ]


def test_frequent_products_match_exact_counts_on_small_data(spark, data_dir):
    counts = fetch_sql_rows(
        "SELECT product_detail, count(*) FROM raw_sales WHERE product_detail <> '' GROUP BY 1",
        data_dir,
    )
    total = sum(n for _, n in counts)
    actual = set(collect_tuples(profiling.approx_frequent_products(spark, data_dir)))
    required, allowed = (
        {(name, n, total) for name, n in counts if n >= share * total}
        for share in (0.005, 0.004)
    )
    assert required <= actual <= allowed


def test_sale_timestamps_match_sale_dates(spark, medium_data):
    timestamp_dates = cleaning.parse_sale_timestamps(spark, medium_data).select(
        "row_seq", F.col("stamped_at").cast("date")
    )
    assert_same_rows(
        collect_tuples(timestamp_dates),
        fetch_sql_rows(
            f"SELECT row_seq, sale_date FROM ({inputs_sql.PARSED_SALES})", medium_data
        ),
    )


@pytest.mark.parametrize(
    "query",
    [
        insights.forecast_store_revenue,
        insights.learn_missing_category,
        insights.segment_stores,
        insights.stitch_signal_pulls,
        insights.suggest_label_terms,
        insights.trim_outliers_until_stable,
        profiling.approx_distinct_transactions,
        profiling.approx_frequent_products,
        quality.link_resent_sales,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, query):
    assert collect_tuples(query(spark, empty_data)) == []
