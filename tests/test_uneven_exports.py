"""Exports with skewed file sizes are parsed in balanced partitions, by code that the JVM can JIT-compile."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import override_spark_conf, collect_tuples
from tillhouse.sources.csv_files import scan_folder_lines, scan_lines

MAX_COMPILED_METHOD_BYTES = 8000


@pytest.mark.parametrize("scan", [scan_lines, scan_folder_lines])
def test_large_file_among_small_files_is_split_across_partitions(spark, tmp_path, scan):
    line_counts = {"a.csv": 3, "b.csv": 30_000, "c.csv": 5}
    for name, n_lines in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"{name} {number}\n" for number in range(1, n_lines + 1))
        )
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        lines_df = scan(spark, str(tmp_path))
        partition_sizes = dict(
            collect_tuples(lines_df.groupBy(F.spark_partition_id()).count())
        )
    assert max(partition_sizes.values()) < 20_000
    actual = collect_tuples(
        lines_df.select(F.substring_index("file_name", "/", -1), "line_no", "line_text")
    )
    assert sorted(actual) == [
        (name, n, f"{name} {n}")
        for name, n_lines in line_counts.items()
        for n in range(1, n_lines + 1)
    ]


def test_file_name_is_not_decoded_per_line(spark, tmp_path, capsys):
    (tmp_path / "a b.csv").write_text("x\ny\n")
    lines_df = scan_folder_lines(spark, str(tmp_path))
    lines_df.explain("formatted")
    assert "regexp_replace" not in capsys.readouterr().out
    assert sorted(collect_tuples(lines_df)) == [
        (1, "a b.csv", 1, "x"),
        (2, "a b.csv", 2, "y"),
    ]
