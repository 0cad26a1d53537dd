"""Tests for the CSV readers, table store, run log and scratch space."""

import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import (
    assert_same_rows,
    create_df,
    fuzz_settings,
    read_log_records,
    override_spark_conf,
    collect_tuples,
)
from tillhouse import InputError, Lake
from tillhouse.analytics.run_history import stage_summary
from tillhouse.scratch import materialize, get_shared_folder, write_copy
from tillhouse.sources import store
from tillhouse.sources.csv_files import scan_csv, scan_folder_lines, scan_lines
from tillhouse.sources.inputs import Sources
from tillhouse.specs import MergeRule, TableSpec

NUMBERS = TableSpec("numbers", {"id": "bigint"}, partition_by="id div 10")


def ids(df):
    return sorted(row_id for (row_id,) in collect_tuples(df))


@fuzz_settings
@given(
    st.lists(
        st.tuples(st.text(' \t\r\n",\\#\x00\ufeffaé🥐', max_size=6), st.floats()),
        min_size=100,
        max_size=100,
    )
)
def test_csv_round_trip_preserves_all_values_except_empty_strings(spark, values):
    records = [
        (text, index, number, text) for index, (text, number) in enumerate(values)
    ]
    df = create_df(
        spark, records, first="string", place="bigint", number="double", last="string"
    )
    stored_df = Lake.temporary(spark).raw.replace(
        TableSpec.like("values", df, file_format="csv"), df
    )
    expected = [
        [None if value == "" else value for value in record] for record in records
    ]
    assert_same_rows(collect_tuples(stored_df), expected, tolerance=0)


def test_scan_csv_normalizes_headers_infers_types_and_numbers_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'Sale Id,Unit-Price,Note,Tip\r\n7,NA,"two\nlines",\r\n8,2.5,"say ""hi""",\r\n'
    )
    (tmp_path / "b.csv").write_bytes(b"Sale Id,Unit-Price,Note,Tip\n9,3, null,\n")
    df = scan_csv(spark, str(tmp_path), numbered=True)
    assert dict(df.dtypes) == {
        "row_seq": "bigint",
        "sale_id": "bigint",
        "unit_price": "double",
        "note": "string",
        "tip": "double",
    }
    assert sorted(collect_tuples(df)) == [
        (1, 7, None, "two\nlines", None),
        (2, 8, 2.5, 'say "hi"', None),
        (3, 9, 3.0, " null", None),
    ]
    assert (
        dict(scan_csv(spark, str(tmp_path), {"sale_id": "string"}).dtypes)["sale_id"]
        == "string"
    )


def test_scan_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("price,qty\n1,2\n")
    (tmp_path / "b.csv").write_text("qty,price\n2,1\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        scan_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("multiline", [True, False])
def test_scan_csv_never_truncates_or_pads_malformed_records(spark, tmp_path, multiline):
    # Synthetic export with malformed records.
    (tmp_path / "a.csv").write_text(
        'id,place,price\n1,"Quay, North",3\n2,Quay, North,3\n3,Quay\n4,,\n5,Quay,3,\n'
    )
    with pytest.raises(InputError, match=r"3 records have .* record 2 of .*a\.csv"):
        scan_csv(spark, str(tmp_path), multiline=multiline)
    quarantined = []
    assert ids(
        scan_csv(
            spark, str(tmp_path), multiline=multiline, quarantine=quarantined.append
        ).select("id")
    ) == [1, 4]
    malformed = {2: "2,Quay, North,3", 3: "3,Quay", 5: "5,Quay,3,"}
    assert sorted(collect_tuples(quarantined[0].drop("file_name"))) == [
        (*line, "wrong_field_count") for line in malformed.items()
    ]


def test_scan_folder_lines_names_files_by_relative_path(spark, tmp_path):
    folder = tmp_path / "my exports"
    (folder / "north").mkdir(parents=True)
    for name in ("a+b é%20.csv", "north/c.csv"):
        (folder / name).write_text("x\n")
    lines = collect_tuples(scan_folder_lines(spark, f"{folder}/"))
    assert sorted(lines) == [(1, "a+b é%20.csv", 1, "x"), (2, "north/c.csv", 1, "x")]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    line_counts = {"a.txt": 3000, "b.txt": 5, "c.txt": 900}
    for name, n_lines in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"{number}\n" for number in range(1, n_lines + 1))
        )
    with override_spark_conf(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines = collect_tuples(scan_lines(spark, str(tmp_path)))
    assert len(lines) == sum(line_counts.values())
    assert all(int(text) == line_no for _, line_no, text in lines)


def test_row_seq_is_added_to_parquet_sales_when_missing(spark, tmp_path):
    create_df(spark, [(30,), (10,), (20,)], transaction_id="bigint").coalesce(
        1
    ).write.parquet(str(tmp_path / "sales"))
    assert sorted(
        collect_tuples(Sources(str(tmp_path / "sales"), "").sales(spark))
    ) == [(1, 30), (2, 10), (3, 20)]


def test_failed_release_does_not_publish_or_delete_data(spark, lake):
    original_df = lake.warehouse.replace(NUMBERS, spark.range(3))
    with pytest.raises(ZeroDivisionError), lake.warehouse.release() as release:
        uncommitted_path = release.replace(NUMBERS, spark.range(9)).folder.path
        release.create(TableSpec("other", {"id": "bigint"}))
        raise ZeroDivisionError
    assert list(lake.warehouse.read_all()) == ["numbers"]
    assert ids(lake.warehouse.read("numbers")) == [0, 1, 2]
    assert lake.warehouse.unused_paths() == [uncommitted_path]

    assert ids(lake.warehouse.replace(NUMBERS, spark.range(1))) == [0]
    assert ids(original_df) == [0, 1, 2]


def test_second_concurrent_commit_is_rejected(spark, lake):
    with pytest.raises(FileExistsError), lake.warehouse.release() as stale_release:
        stale_release.create(NUMBERS)
        lake.warehouse.replace(NUMBERS, spark.range(2))
    assert ids(lake.warehouse.read("numbers")) == [0, 1]


def test_partition_overwrite_preserves_other_partitions_and_schema(spark, lake):
    lake.warehouse.replace(NUMBERS, spark.range(5, 35, 10))
    with lake.warehouse.release() as release:
        unchanged_paths = release.paths("numbers", [0])
        replaced_paths = release.paths("numbers", [1, 2])
        release.refill(
            "numbers",
            create_df(spark, [("x", 11)], extra="string", id="int"),
            partitions=[1, 2],
        )
    assert lake.warehouse.current().paths("numbers", [0]) == unchanged_paths
    assert lake.warehouse.unused_paths() == replaced_paths
    assert (
        ids(lake.warehouse.read("numbers")),
        lake.warehouse.read("numbers").dtypes,
    ) == ([5, 11], [("id", "bigint")])
    assert ids(lake.warehouse.read("numbers", [1, 7])) == [11]

    with lake.warehouse.release() as release:
        release.refill("numbers", spark.range(0))
    assert ids(lake.warehouse.read("numbers")) == []


def test_upserts_and_deletes_survive_incremental_and_full_compaction(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(store, "WRITES_PER_FOLD", 3)
    rule = MergeRule(["id"], deleted_if="value < 0")
    spec = TableSpec(
        "values",
        {"id": "bigint", "value": "bigint"},
        partition_by="abs(value) % 2",
        merge_rule=rule,
    )
    expected = dict.fromkeys(range(100), 0)
    lake.warehouse.replace(spec, create_df(spark, expected.items(), **spec.columns))
    initial_paths = lake.warehouse.current().paths(spec.name)
    for changes in (
        {1: 1, 2: -1, None: 5},
        {1: 2, 200: 7},
        {3: -1, None: 6},
        {3: 9, 200: -1},
    ):
        with lake.warehouse.release() as release:
            release.append(spec.name, create_df(spark, changes.items(), **spec.columns))
        expected = {
            key: value for key, value in (expected | changes).items() if value >= 0
        }
        assert_same_rows(
            collect_tuples(lake.warehouse.read(spec.name)), expected.items()
        )
    assert set(initial_paths) < set(lake.warehouse.current().paths(spec.name))

    lake.warehouse.compact()
    assert_same_rows(
        collect_tuples(spark.read.parquet(*lake.warehouse.current().paths(spec.name))),
        expected.items(),
    )


def test_delete_from_empty_table_does_not_insert_a_row(spark, lake):
    spec = TableSpec(
        "values",
        {"id": "int", "value": "int"},
        merge_rule=MergeRule(["id"], deleted_if="value < 0"),
    )
    with lake.warehouse.release() as release:
        release.create(spec)
        release.append(
            spec.name, create_df(spark, [(1, -1), (2, None)], **spec.columns)
        )
    assert collect_tuples(lake.warehouse.read(spec.name)) == [(2, None)]


def test_latest_release_is_found_without_directory_listing(lake, monkeypatch):
    monkeypatch.delattr(type(lake.checkpoints), "names")
    for batch_id in range(20):
        with lake.warehouse.release() as release:
            release.create_if_absent(NUMBERS)
            assert release.claim("numbers", "stream", batch_id)
        assert not lake.warehouse.current().claim("numbers", "stream", batch_id)


def test_batch_is_claimed_once_and_older_batch_ids_are_rejected(lake):
    with lake.warehouse.release() as release:
        release.create(NUMBERS)
        assert [
            release.claim("numbers", "stream", batch_id) for batch_id in (0, 1, 1)
        ] == [True, True, False]
    with pytest.raises(InputError, match="already holds batch 1"):
        lake.warehouse.current().claim("numbers", "stream", 0)


def test_reading_unknown_table_raises_input_error(lake):
    with pytest.raises(InputError, match="no table numbers"):
        lake.warehouse.read("numbers")


def test_run_log_records_failures_and_can_be_summarized(lake):
    with lake.log.stage("load") as record:
        record["rows"] = 3
    with pytest.raises(ValueError, match="domain"), lake.log.stage("load"):
        math.sqrt(-1)
    outcomes = [
        (record["status"], record.get("rows")) for record in read_log_records(lake)
    ]
    assert outcomes == [("success", 3), ("failed", None)]
    summary_df = stage_summary(lake.log.lines("here")).select(
        "site", "stage", "n_records", "n_failed", "last_status"
    )
    assert collect_tuples(summary_df) == [("here", "load", 2, 1, "failed")]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3), "test").inputFiles()
    )


def test_discard_deletes_only_its_own_copy(spark):
    copies = [write_copy(spark.range(3), "test") for _ in range(2)]
    copies[0].discard()
    assert [Path.from_uri(copy.rows.inputFiles()[0]).exists() for copy in copies] == [
        False,
        True,
    ]


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
