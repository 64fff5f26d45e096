"""Test streaming jobs across micro-batches: restarts, crash recovery, late data and retractions."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimlake.operators.screening import ALREADY_STORED
from claimlake.plans.feed_load import FeedLoad
from claimlake.plans.running_tallies import IncrementalAggregate
from claimlake.plans.summary import SUMMARY, refresh_summary
from claimlake.plans.updates import repair_statuses
from claimlake.schema import CLAIMS, FEED, INCIDENTS
from claimlake.session import overriding
from claimlake.sources.warehouse import Warehouse
from claimlake.streaming.batches import read_landing_stream, start_job
from claimlake.streaming.feed import (
    QUALITY_REPORT,
    start_feed_load,
    start_quality_report,
)
from claimlake.streaming.kpis import (
    INCIDENTS_BY_ID,
    STREAMED_SUMMARY,
    WATCH_LIST,
    start_fraud_watch,
    start_monthly_kpis,
)
from claimlake.streaming.replay import ReplayConfig, replay
from claimlake.streaming.unclaimed import (
    UNCLAIMED,
    finalize_unclaimed_incidents,
    start_unclaimed_watch,
)
from tests.records import delivered, stored
from tests.support import (
    LARGE_DATA_CONF,
    get_executed_plan,
    read_records,
    collect_sorted_rows,
    table,
    to_arrow,
    collect_sorted_values,
    write_table,
)


class LandingFolder:
    """A landing directory for test input files, with a stream that reads from it."""

    def __init__(self, spark, parent_dir: Path, layout):
        self._layout = layout
        self._folder = parent_dir / layout.name
        self._folder.mkdir()
        self.records = []
        self.stream = read_landing_stream(spark, str(self._folder), layout)

    def deliver(self, *records):
        temp_file = self._folder / ".draft"
        pq.write_table(to_arrow(self._layout.types, records), temp_file)
        temp_file.rename(self._folder / f"{len(self.records)}.parquet")
        self.records.extend(records)


@pytest.fixture(autouse=True)
def _few_state_stores(spark):
    with overriding(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def crash_after_publishing(start_query):
    """Run a query that fails after publishing a batch, before Spark commits it to the checkpoint."""
    original_publish = Warehouse.publish

    def publish_and_crash(warehouse):
        original_publish(warehouse)
        raise OSError("made-up crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "publish", publish_and_crash)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            start_query().awaitTermination()


def test_feed_load_recovers_without_loading_or_quarantining_twice(
    spark, tmp_path, target
):
    feed = LandingFolder(spark, tmp_path, FEED)
    feed.deliver(delivered(1, 7, age=3), delivered(2, 8))
    crash_after_publishing(lambda: start_feed_load(feed.stream, target))
    feed.deliver(delivered(3, 8), delivered(4, 7, incident_date="1999-01-01"))
    start_feed_load(feed.stream, target).awaitTermination()

    warehouse = Warehouse(spark, target)
    assert collect_sorted_rows(warehouse.book.claims, "claim_id", "policy_number") == [
        (1, 8),
        (2, 7),
    ]
    rejected = collect_sorted_rows(
        warehouse.read(FeedLoad.quarantine_table), "feed_position", "reject_reason"
    )
    assert rejected == [(1, "age fails its check"), (3, ALREADY_STORED)]


def test_batch_is_applied_once_on_latest_release_after_write_conflict(
    spark, tmp_path, target
):
    def append_with_conflict(warehouse, batch_df):
        if not warehouse.release:
            concurrent_writer = Warehouse(spark, target)
            concurrent_writer.create(INCIDENTS)
            concurrent_writer.publish()
        warehouse.append(CLAIMS.name, batch_df)
        warehouse.publish()

    claims = LandingFolder(spark, tmp_path, CLAIMS)
    claims.deliver(stored(1))
    start_job(claims.stream, target, "copy", append_with_conflict).awaitTermination()
    book = Warehouse(spark, target).book
    assert (book.incidents.count(), collect_sorted_values(book.claims, "claim_id")) == (
        0,
        [1],
    )


def test_duplicates_are_counted_per_file_across_batches(spark, tmp_path, target):
    def make_record(position, source_file, policy_number):
        return delivered(
            position, 0, source_file=source_file, policy_number=policy_number
        )

    feed = LandingFolder(spark, tmp_path, FEED)
    feed.deliver(
        make_record(5, "a", 1), make_record(6, "a", None), make_record(7, "c", 1)
    )
    crash_after_publishing(lambda: start_quality_report(feed.stream, target))
    feed.deliver(
        make_record(1, "a", 1),
        make_record(2, "a", None),
        make_record(3, "b", 1),
        make_record(4, "b", 1),
    )
    start_quality_report(feed.stream, target).awaitTermination()

    report_df = Warehouse(spark, target).read(QUALITY_REPORT)
    counts = collect_sorted_rows(
        report_df, "source_file", "row_count", "duplicate_policy_numbers"
    )
    assert counts == [("a", 4, 2), ("b", 2, 1), ("c", 1, 0)]


def test_late_claim_updates_its_incident_month_exactly_once(spark, tmp_path, target):
    write_table(
        tmp_path, INCIDENTS, [stored(1), stored(2, incident_date=date(2001, 5, 9))]
    )
    claims = LandingFolder(spark, tmp_path, CLAIMS)
    incidents_dir = str(tmp_path)
    claims.deliver(stored(1), stored(2))
    crash_after_publishing(
        lambda: start_monthly_kpis(claims.stream, incidents_dir, target)
    )
    claims.deliver(stored(3, incident_id=2, fraud_reported=True), stored(4))
    start_monthly_kpis(claims.stream, incidents_dir, target).awaitTermination()

    assert collect_sorted_rows(
        Warehouse(spark, target).read(STREAMED_SUMMARY.name)
    ) == [
        (date(2001, 5, 1), 2, 1000, 50, 50),
        (date(2015, 1, 1), 1, 1000, 0, 100),
    ]


def test_streaming_and_batch_summaries_each_count_their_own_claims_once(
    spark, tmp_path, target
):
    warehouse = Warehouse(spark, target)
    claims = LandingFolder(spark, tmp_path, CLAIMS)
    for layout in (INCIDENTS, CLAIMS):
        warehouse.append(
            layout.name, table(spark, layout, [stored(1, claim_status="stale")])
        )
    refresh_summary(warehouse)

    def stream_and_refresh(*records):
        claims.deliver(*records)
        start_monthly_kpis(claims.stream, target, target).awaitTermination()
        warehouse = Warehouse(spark, target)
        repair_statuses(warehouse)
        refresh_summary(warehouse)
        summary_dfs = (
            warehouse.read(layout.name) for layout in (SUMMARY, STREAMED_SUMMARY)
        )
        return [collect_sorted_values(df, "total_claims") for df in summary_dfs]

    assert stream_and_refresh(stored(1), stored(2, incident_id=1)) == [[1], [2]]
    assert stream_and_refresh(stored(3, incident_id=1)) == [[1], [3]]


def test_running_query_reads_newly_published_incidents(spark, tmp_path, target):
    source = Warehouse(spark, str(tmp_path / "source"))
    claims = LandingFolder(spark, tmp_path, CLAIMS)
    claims.deliver(stored(1))
    query = start_monthly_kpis(
        claims.stream, source.root, target, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        source.append(INCIDENTS.name, table(spark, INCIDENTS, [stored(1), stored(2)]))
        source.publish()
        claims.deliver(stored(2))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_values(
        Warehouse(spark, target).read(STREAMED_SUMMARY.name), "total_claims"
    ) == [2]


def test_incident_lookup_copies_incrementally_and_avoids_shuffle(spark, target):
    warehouse = Warehouse(spark, target)
    batch_df = table(spark, CLAIMS, [stored(3), stored(900)])

    def write_and_look_up(write_fn, keys):
        write_fn(INCIDENTS.name, table(spark, INCIDENTS, map(stored, keys)))
        warehouse.publish()
        matched_df = INCIDENTS_BY_ID.look_up(warehouse, target, batch_df)
        return matched_df, warehouse.paths(INCIDENTS_BY_ID.layout.name)

    with overriding(spark, LARGE_DATA_CONF):
        _, initial_paths = write_and_look_up(warehouse.append, range(500))
        matched_df, updated_paths = write_and_look_up(
            warehouse.append, range(500, 1000)
        )
        plan = get_executed_plan(matched_df)
    assert (collect_sorted_values(matched_df, "incident_id"), updated_paths[:-1]) == (
        [3, 900],
        initial_paths,
    )
    assert "GreaterThanOrEqual(incident_id,900)" in plan
    assert "hashpartitioning" not in plan
    assert collect_sorted_values(
        write_and_look_up(warehouse.replace, [900])[0], "incident_id"
    ) == [900]


def test_claims_with_skewed_incident_key_are_preaggregated_before_shuffle(
    spark, target
):
    class PlanCapturingWarehouse(Warehouse):
        def write_apart(self, name, df, condition):
            self.plan = get_executed_plan(df)
            return super().write_apart(name, df, condition)

    warehouse = PlanCapturingWarehouse(spark, target)
    incidents_df = table(spark, INCIDENTS, [stored(1)])
    claims_df = table(spark, CLAIMS, [stored(key, incident_id=1) for key in range(300)])
    IncrementalAggregate("tallies", ("incident_state",)).add(
        warehouse, claims_df, lambda _: incidents_df
    )
    assert "HashAggregate(keys=[incident_id], functions=[partial_sum" in warehouse.plan
    assert collect_sorted_values(warehouse.read("tallies"), "total_claims") == [300]


def test_replay_with_one_file_per_batch_processes_all_rows_in_arrival_order(
    spark, tiny_data, target
):
    batches = []

    def record_batch(warehouse, batch_df):
        batches.append(collect_sorted_values(batch_df, "feed_position"))

    with overriding(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "4"}):
        config = ReplayConfig(waves=2, files_per_batch=1)
        replay(
            spark,
            tiny_data,
            [FEED],
            target,
            config,
            lambda stream: start_job(stream, target, "note", record_batch),
        )
    assert len(batches) == 8
    assert sum(batches, []) == sorted(
        row["feed_position"] for row in read_records(tiny_data, FEED)
    )


def test_watch_list_entries_are_inserted_updated_and_deleted(spark, tmp_path, target):
    states = ["recovers", "stays", "turns red", "untouched"]
    incidents = [stored(key, incident_state=state) for key, state in enumerate(states)]
    write_table(tmp_path, INCIDENTS, incidents)
    claims = LandingFolder(spark, tmp_path, CLAIMS)

    def make_claims(state, fraud_count, non_fraud_count):
        fraud_flags = [True] * fraud_count + [False] * non_fraud_count
        return [
            stored(0, incident_id=states.index(state), fraud_reported=flag)
            for flag in fraud_flags
        ]

    def start_query():
        return start_fraud_watch(claims.stream, str(tmp_path), target)

    def read_watch_list():
        return collect_sorted_rows(
            Warehouse(spark, target).read(WATCH_LIST), "incident_state", "total_claims"
        )

    claims.deliver(*make_claims("recovers", 3, 0), *make_claims("stays", 1, 0))
    claims.deliver(*make_claims("turns red", 0, 2), *make_claims("untouched", 1, 0))
    crash_after_publishing(start_query)
    assert read_watch_list() == [("recovers", 3), ("stays", 1), ("untouched", 1)]
    claims.deliver(
        *make_claims("recovers", 0, 7),
        *make_claims("stays", 0, 1),
        *make_claims("turns red", 1, 0),
    )
    start_query().awaitTermination()
    assert read_watch_list() == [("stays", 2), ("turns red", 3), ("untouched", 1)]


def test_unclaimed_incidents_wait_for_lagging_claim_stream_and_are_emitted_once(
    spark, tmp_path, target
):
    # This time zone has a DST transition between the first incidents and their deadline.
    timezone_conf = {"spark.sql.session.timeZone": "America/New_York"}
    loaded_at = datetime(2015, 3, 1, 23, 30)
    epsilon = timedelta(microseconds=1)
    deadline = loaded_at + timedelta(days=30)
    past_deadline = loaded_at + timedelta(days=200)
    incidents = LandingFolder(spark, tmp_path, INCIDENTS)
    claims = LandingFolder(spark, tmp_path, CLAIMS)

    def run_query():
        with overriding(spark, timezone_conf):
            streams = incidents.stream, claims.stream
            query = start_unclaimed_watch(*streams, target, state_partitions=3)
            query.awaitTermination()
        assert {
            operator.numShufflePartitions
            for operator in query.lastProgress.stateOperators
        } == {3}
        return collect_sorted_values(
            Warehouse(spark, target).read(UNCLAIMED), "incident_id"
        )

    incidents.deliver(*(stored(key, created_at=loaded_at) for key in range(1, 5)))
    incidents.deliver(stored(5, created_at=past_deadline))
    claims.deliver(
        stored(1, created_at=loaded_at - epsilon), stored(2, created_at=loaded_at)
    )
    assert run_query() == []
    claims.deliver(
        stored(3, created_at=deadline), stored(4, created_at=deadline + epsilon)
    )
    claims.deliver(stored(99, created_at=past_deadline))
    assert run_query() == [], "after a restart, both streams have to deliver again"
    incidents.deliver(stored(6, created_at=past_deadline))
    claims.deliver(stored(5, created_at=past_deadline))
    assert run_query() == [1, 4]

    static_dfs = table(spark, INCIDENTS, incidents.records), table(
        spark, CLAIMS, claims.records
    )
    for _ in range(2):
        assert collect_sorted_values(
            finalize_unclaimed_incidents(*static_dfs, target), "incident_id"
        ) == [1, 4, 6]
