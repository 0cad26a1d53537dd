"""Streaming jobs match the batch results regardless of arrival order or restarts."""

import itertools

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_matches_sql, read_log_records
from tillhouse.queries import inputs, streams_sql
from tillhouse.sources.store import WRITES_PER_FOLD, Release
from tillhouse.streaming import jobs
from tillhouse.streaming.inbox import replay_sales, read_sales_stream

JOBS = {
    jobs.WIDE_FACT: (jobs.maintain_wide_fact, True, streams_sql.NUMBERED_WIDE_FACT),
    jobs.UNIQUE_SALES: (
        jobs.maintain_deduplicated_sales,
        False,
        streams_sql.UNIQUE_SALES,
    ),
    jobs.DAILY_CATEGORY_REVENUE_TABLE: (
        jobs.maintain_daily_category_revenue,
        True,
        streams_sql.DAILY_CATEGORY_REVENUE,
    ),
    jobs.HOURLY_STORE_REVENUE_TABLE: (
        jobs.maintain_hourly_store_revenue,
        False,
        streams_sql.HOURLY_STORE_REVENUE,
    ),
    jobs.STORE_FAULTS_TABLE: (
        jobs.monitor_quality,
        False,
        streams_sql.STORE_QUALITY_COUNTS,
    ),
}


@pytest.fixture
def stops_twice(monkeypatch):
    """Inject one failure just before the second release is published and another just after."""
    original_publish = Release.publish
    attempts = itertools.count(1)

    def flaky_publish(release):
        attempt = next(attempts)
        if attempt != 2:
            original_publish(release)
        if attempt in (2, 3):
            raise RuntimeError("stopped")

    monkeypatch.setattr(Release, "publish", flaky_publish)


@pytest.mark.usefixtures("stops_twice")
@pytest.mark.parametrize("table", JOBS)
def test_rows_are_processed_exactly_once_across_restarts(
    spark, lake, hostile_data, tmp_path, table
):
    job, needs_readings, reference_sql = JOBS[table]
    sales = pq.read_table(inputs.get_table_path(hostile_data, "raw_sales")).sort_by(
        [("row_seq", "descending")]
    )
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run_job():
        extra_args = [inputs.read_signal(spark, hostile_data)] if needs_readings else []
        job(
            lake, read_sales_stream(spark, str(inbox), files_per_batch=1), *extra_args
        ).awaitTermination()

    pq.write_table(sales[:400], inbox / "first.parquet")
    pq.write_table(sales[400:1000], inbox / "second.parquet")
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="stopped"):
            run_job()
    pq.write_table(sales[1000:], inbox / "third.parquet")
    run_job()

    stored_df = lake.warehouse.read(table)
    assert_matches_sql(stored_df, reference_sql, hostile_data)
    if table == jobs.WIDE_FACT:
        assert stored_df.count() + lake.warehouse.read(
            jobs.REJECTED_SALES
        ).count() == len(sales)
    if table == jobs.STORE_FAULTS_TABLE:
        assert sorted(record["rows"] for record in read_log_records(lake)) == [
            400,
            500,
            600,
        ]


def test_folder_count_and_write_amplification_stay_bounded_over_fifty_batches(
    spark, lake, hostile_data, tmp_path
):
    sales = pq.read_table(inputs.get_table_path(hostile_data, "raw_sales"))
    inbox = tmp_path / "inbox"
    pq.write_to_dataset(
        sales,
        inbox,
        max_rows_per_file=len(sales) // 50,
        row_group_size=len(sales) // 50,
    )
    query = jobs.maintain_deduplicated_sales(
        lake, read_sales_stream(spark, str(inbox), files_per_batch=1)
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 49
    assert_matches_sql(
        lake.warehouse.read(jobs.UNIQUE_SALES), streams_sql.UNIQUE_SALES, hostile_data
    )
    current_paths = lake.warehouse.current().paths(jobs.UNIQUE_SALES)
    assert len(current_paths) <= WRITES_PER_FOLD + 2
    assert sum(
        pq.read_table(path).num_rows
        for path in current_paths + lake.warehouse.unused_paths()
    ) < 4 * len(sales)


def test_single_file_is_fully_replayed_in_multiple_batches(
    spark, hostile_data, tmp_path
):
    stream_df = replay_sales(
        spark, inputs.get_table_path(hostile_data, "raw_sales"), n_batches=3
    )
    query = (
        stream_df.writeStream.format("noop")
        .trigger(availableNow=True)
        .start(checkpointLocation=str(tmp_path))
    )
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert (len(batch_sizes), sum(batch_sizes)) == (
        3,
        inputs.sales(spark, hostile_data).count(),
    )
