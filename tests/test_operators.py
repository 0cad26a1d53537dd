"""Tests for the cleaning, quantile, join and graph operators."""

import itertools
import math
import random
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    create_df,
    override_spark_conf,
    collect_tuples,
)
from tillhouse import InputError
from tillhouse.kernels import graphs
from tillhouse.operators import (
    cleaning,
    columns,
    components,
    encoding,
    joins,
    quantiles,
)
from tillhouse.operators.dedup import key_source, sale_content_key, with_transaction_key
from tillhouse.specs import TableSpec

PROBABILITIES = [0, 0.25, 0.5, 0.99, 1]
_rng = np.random.default_rng(3)
SAMPLES = {
    "smooth": _rng.lognormal(size=5000),
    "crowded": 1e9 + _rng.random(5000) * 1e-3,
    "adjacent": 1 + np.arange(3000) * 2.0**-52,
    "vast": _rng.choice([-1, 1], 2000) * 10.0 ** _rng.uniform(-300, 300, 2000),
    "tiny": 10.0 ** _rng.uniform(-300, -5, 500),
    "tied": _rng.integers(-2, 3, 999).astype(float),
    "single": np.array([4.5]),
}


def create_numbers_df(spark, values):
    return create_df(spark, [(value,) for value in values], x="double")


def samples(spark):
    rows = [
        (name, value)
        for name, values in SAMPLES.items()
        for value in [*values, None, math.nan, math.inf]
    ]
    return create_df(spark, rows, name="string", x="double")


def test_exact_quantiles_match_numpy(spark):
    measures = {
        name: F.when(F.col("name") == name, F.col("x")) for name in [*SAMPLES, "absent"]
    }
    actual = quantiles.exact_quantiles(samples(spark), measures, PROBABILITIES)
    assert actual.pop("absent") == quantiles.Distribution(
        0, None, None, dict.fromkeys(PROBABILITIES)
    )
    for name, values in SAMPLES.items():
        assert actual[name].count == len(values)
        assert (actual[name].minimum, actual[name].maximum) == (
            values.min(),
            values.max(),
        )
        assert list(actual[name].quantiles.values()) == pytest.approx(
            np.quantile(values, PROBABILITIES), rel=4e-16, abs=0
        )


def test_grouped_quantiles_match_numpy(spark):
    df = samples(spark).replace("tied", None, "name")
    histogram = quantiles.value_histogram(df, ["name"], F.col("x"))
    actual = collect_tuples(
        quantiles.grouped_quantiles(
            histogram, ["name"], {f"q{n}": p for n, p in enumerate(PROBABILITIES)}
        )
    )
    assert len(actual) == len(SAMPLES)
    for name, *values in actual:
        assert values == pytest.approx(
            np.quantile(SAMPLES[name or "tied"], PROBABILITIES), rel=4e-16, abs=0
        )


@pytest.mark.parametrize(
    ("values", "filled"),
    [([1, 2, None, math.inf], [1, 2, 1.5, 1.5]), ([None, math.nan], [None, None])],
)
def test_impute_median(spark, values, filled):
    assert [
        x
        for (x,) in collect_tuples(
            cleaning.impute_median(create_numbers_df(spark, values), ["x"])
        )
    ] == filled


@pytest.mark.parametrize(
    ("values", "clipped"),
    [
        ([1, 2, 3, 4, 5, 100, None], [1, 2, 3, 4, 5, 8.5, None]),
        ([1, 1, 1, 1, 9], [1] * 5),
        ([None, math.nan], [None, None]),
    ],
)
def test_clip_iqr_with_and_without_scaling(spark, values, clipped):
    unscaled_df = cleaning.clip_iqr(create_numbers_df(spark, values), ["x"])
    assert [x for (x,) in collect_tuples(unscaled_df)] == clipped
    scaled_df = cleaning.clip_iqr(create_numbers_df(spark, values), ["x"], scale=True)
    assert collect_tuples(scaled_df) == collect_tuples(
        cleaning.scale_minmax(unscaled_df, ["x"])
    )


@pytest.mark.parametrize(
    ("values", "scaled"),
    [([2, 4, 6, None], [0, 0.5, 1, None]), ([3, 3, None], [0, 0, 0])],
)
def test_scale_minmax(spark, values, scaled):
    assert [
        x
        for _, x in collect_tuples(
            cleaning.scale_minmax(create_numbers_df(spark, values), ["x"])
        )
    ] == scaled


def test_exclude_values_ignores_case_but_not_spaces(spark):
    df = create_df(spark, [("BRANDED",), (" branded",), (None,)], section="string")
    assert collect_tuples(
        cleaning.exclude_values(df, {"section": ["branded"], "absent": ["x"]})
    ) == [(" branded",), (None,)]


def test_one_hot_encoding_is_case_sensitive(spark):
    encoded_df = encoding.one_hot_columns(
        create_df(spark, [("a.b",), ("A.B",), (None,)], v="string"), "v"
    )
    assert encoded_df.columns == ["v", "v_A.B", "v_a.b~", "v_unknown"]
    assert collect_tuples(encoded_df) == [
        ("a.b", False, True, False),
        ("A.B", True, False, False),
        (None, False, False, True),
    ]


def test_one_hot_columns_cover_every_value_and_round_trip_through_the_store(
    spark, lake
):
    values = [*(f"{number:04d}" for number in range(1500)), "Promo ${x}", 'a`b,"c"']
    encoded_df = encoding.one_hot_columns(
        create_df(spark, [(value,) for value in values], v="string").coalesce(1), "v"
    )
    stored_df = lake.curated.replace(
        TableSpec.like("flags", encoded_df, file_format="csv"), encoded_df
    )
    assert stored_df.dtypes[1:] == [(f"v_{value}", "boolean") for value in values]
    assert (
        np.array(stored_df.toArrow().sort_by("v").drop("v")) == np.eye(len(values))
    ).all()


def test_errors_name_colliding_and_missing_columns(spark):
    df = spark.range(1).select(
        F.lit(1).alias("Unit Price"), F.lit(2).alias("unit-price")
    )
    with pytest.raises(InputError, match="unit_price"):
        columns.normalize_columns(df)
    with pytest.raises(InputError, match="the export lacks required columns: a, b"):
        columns.require_columns(df, ["a", "Unit Price", "b"], "the export")


@pytest.mark.parametrize(
    ("names", "day"),
    [
        (("x", "unnamed_0", "date"), 3),
        (("x", "unnamed_0", "y"), 2),
        (("day", "x", "y"), 1),
    ],
)
def test_resolve_date_column(spark, names, day):
    series_df = create_df(
        spark,
        [("2024-01-01", "2024-01-02", "2024-01-03 18:00")],
        **dict.fromkeys(names, "string"),
    )
    assert collect_tuples(
        columns.resolve_date_column(series_df).select("trend_date")
    ) == [(date(2024, 1, day),)]


def test_pick_measures_prefers_known_names_then_schema_order(spark):
    df = create_df(
        spark, [], till="int", unit_price="string", tip="double", total_bill="double"
    )
    assert columns.pick_measures(df) == ["total_bill", "till"]
    assert columns.pick_measures(df, exclude=["till"]) == ["total_bill", "tip"]


def test_add_missing_columns_and_conform_to_schema(spark):
    df = columns.add_missing_columns(
        create_df(spark, [(1, "x")], a="int", extra="string"), {"a": 9, "b": 0}
    )
    conformed_df = columns.conform_to_schema(
        df, {"b": "double", "key": "string"}, renames={"a": "key"}
    )
    assert (conformed_df.dtypes, collect_tuples(conformed_df)) == (
        [("b", "double"), ("key", "string")],
        [(0.0, "1")],
    )


def test_content_key_falls_back_to_first_three_columns(spark):
    df = create_df(
        spark,
        [(1, 1, 1, 1, 1), (2, 1, 1, 1, 2), (3, 1, 1, 2, 1)],
        row_seq="int",
        a="int",
        b="int",
        c="int",
        d="int",
    )
    first, second, third = collect_tuples(df.select(sale_content_key(df)))
    assert first == second != third


def test_transaction_key_prefers_id_then_surrogate_key_then_content(spark):
    records = [
        (1, 7, "a", 0.0),
        (2, 8, "b", -0.0),
        (3, 9, "c", math.nan),
        (4, 10, "d", None),
    ]
    df = create_df(
        spark,
        records,
        row_seq="int",
        transaction_id="int",
        transaction_sk="string",
        amount="double",
    )
    keys = {}
    for _ in range(3):
        keys[key_source(df)] = [
            key
            for (key,) in collect_tuples(
                with_transaction_key(df).select("transaction_key")
            )
        ]
        df = df.drop(key_source(df))
    assert (keys["transaction_id"], keys["transaction_sk"]) == (
        ["7", "8", "9", "10"],
        list("abcd"),
    )
    assert (
        keys["content"][0]
        == keys["content"][1]
        != keys["content"][2]
        == keys["content"][3]
    )


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_join_and_balances_hot_and_null_keys(spark, how):
    df = spark.range(9000).withColumn(
        "key", F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    )
    lookup_df = df.filter("key % 2 = 0").groupBy("key").count()
    with override_spark_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.lookup(df, lookup_df, ["key"], weight="count", how=how)
        assert_same_rows(
            collect_tuples(joined_df), collect_tuples(df.join(lookup_df, "key", how))
        )
        partition_sizes = [
            size
            for _, size in collect_tuples(
                joined_df.withColumn("task", F.spark_partition_id())
                .groupBy("task")
                .count()
            )
        ]
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / 8


def test_connected_components_handles_long_chains_across_partitions(spark):
    nodes = random.Random(5).sample(range(-(10**12), 10**12), 900)
    chains = [nodes[:400], nodes[400:402], nodes[402:600]]
    hub = max(nodes[600:])
    spokes = nodes[600:]
    edges = [edge for chain in chains for edge in itertools.pairwise(chain)] + [
        (hub, spoke) for spoke in spokes
    ]
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_tuples(
            components.connected_components(
                create_df(spark, edges * 2, a="bigint", b="bigint")
            )
        )
    assert_same_rows(
        actual,
        [
            (node, min(group))
            for group in [*chains, spokes]
            for node in group
            if node != min(group)
        ],
    )


@pytest.mark.parametrize(("n_groups", "adaptive"), [(1, "false"), (3000, "true")])
def test_nodes_with_two_roots_converge_in_one_round_regardless_of_edge_batching(
    spark, monkeypatch, n_groups, adaptive
):
    monkeypatch.setattr(graphs, "MAX_EDGES_AT_ONCE", 1)
    edges = [
        (3 * group + 2, 3 * group + offset)
        for group in range(n_groups)
        for offset in (0, 1)
    ]
    conf = {
        "spark.sql.adaptive.enabled": adaptive,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
    }
    with override_spark_conf(spark, conf):
        rounds = list(
            itertools.islice(
                components.iter_contraction_rounds(
                    create_df(spark, edges, a="bigint", b="bigint")
                ),
                4,
            )
        )
    assert len(rounds) == 2
    assert_same_rows(
        collect_tuples(rounds[-1]),
        [(node, node - node % 3) for node in range(3 * n_groups) if node % 3],
    )
    assert not any(Path.from_uri(file).exists() for file in rounds[0].inputFiles())
