"""Test that streaming output is independent of batching, arrival order and restarts."""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import pytest

from clipyard.sources.site import table_path
from clipyard.sources.tables import Outputs, Table
from clipyard.streaming import activity, content
from tests.support import (
    assert_matches_sql,
    parse_utc,
    read_raw_rows,
    get_reference_sql,
    read_output_table,
    collect_sorted_tuples,
    uid,
    write_rows,
)

# Each entry is (job, source table, output table whose write is interrupted).
STREAMS = [
    (activity.stream_playback_counters, "user_activity", "playback_counters"),
    (activity.stream_login_failures, "user_activity", "login_attempts"),
    (activity.stream_daily_views, "user_activity", "view_log"),
    (activity.stream_hourly_engagement, "user_activity", "finished_hours"),
    (content.stream_rating_totals, "user_ratings", "current_ratings"),
    (content.stream_comment_views, "video_comments", "comments_by_video"),
    (content.stream_video_expiry, "video_changes", "live_videos"),
    (content.stream_staged_ingest, "staged_files", "ingested_videos"),
]
PARAMETRIZE_STREAMS = pytest.mark.parametrize(
    ("job", "feed", "stop"), STREAMS, ids=[job.__name__ for job, _, _ in STREAMS]
)


@PARAMETRIZE_STREAMS
def test_interrupted_stream_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, output_dir, stopping_at, job, feed, stop
):
    with stopping_at(stop, write=2):
        job(spark, awkward_dir, output_dir, batches=4)
    assert_matches_sql(
        job(spark, awkward_dir, output_dir, batches=4),
        awkward_dir,
        get_reference_sql(job),
    )
    labels = Outputs(spark, output_dir).table(stop).labels()
    assert len(labels) >= 4
    assert_matches_sql(
        job(spark, awkward_dir, output_dir), awkward_dir, get_reference_sql(job)
    )
    assert Outputs(spark, output_dir).table(stop).labels() == labels


@PARAMETRIZE_STREAMS
def test_incremental_run_ingests_new_files(
    spark, awkward_dir, tmp_path, output_dir, job, feed, stop
):
    rows = read_raw_rows(awkward_dir, feed)
    random.Random(0).shuffle(rows)
    landing_dir = Path(table_path(tmp_path, feed))
    landing_dir.mkdir()
    write_rows(
        table_path(tmp_path, "user_credentials"),
        "user_credentials",
        read_raw_rows(awkward_dir, "user_credentials"),
    )
    for parts in ([0], [1, 2, 3]):
        for part in parts:
            write_rows(
                landing_dir / f"{part}.parquet",
                feed,
                rows[len(rows) * part // 4 : len(rows) * (part + 1) // 4],
            )
        result = job(spark, str(tmp_path), output_dir, batches=2)
    assert_matches_sql(result, awkward_dir, get_reference_sql(job))


def test_late_views_are_counted_in_open_and_finalized_windows(
    spark, tmp_path, output_dir
):
    landing_dir = Path(table_path(tmp_path, "user_activity"))
    landing_dir.mkdir()

    def ingest_and_count_views(*events):
        base_event = dict(activity_type="view", videoid="v")
        rows = [
            base_event
            | dict(
                activity_id=id,
                activity_timestamp=parse_utc(time),
                received_at=parse_utc(time),
            )
            for id, time in events
        ]
        write_rows(landing_dir / f"{events[0][0]}.parquet", "user_activity", rows)
        hourly_df = activity.stream_hourly_engagement(
            spark, str(tmp_path), output_dir, batches=1
        )
        return collect_sorted_tuples(hourly_df, "hour", "views")

    first_day = "2024-12-01T10:30"
    next_day = "2024-12-02T11:00"
    assert ingest_and_count_views(("a", first_day)) == [(10, 1)]
    assert ingest_and_count_views(("b", first_day), ("c", next_day)) == [
        (10, 2),
        (11, 1),
    ]
    assert ingest_and_count_views(("d", first_day), ("a", first_day)) == [
        (10, 3),
        (11, 1),
    ]
    tables = ("finished_hours", "hour_corrections", "open_hours")
    assert [
        collect_sorted_tuples(read_output_table(spark, output_dir, name), "views")
        for name in tables
    ] == [[(2,)], [(1,)], [(1,)]]


def test_rating_batches_do_not_read_stored_ratings(spark, awkward_dir, monkeypatch):
    original_read, tables_read = Table.read, []
    monkeypatch.setattr(
        Table,
        "read",
        lambda table: tables_read.append(Path(table.path).name) or original_read(table),
    )
    content.stream_rating_totals(spark, awkward_dir, state_partitions=2)
    assert tables_read == ["rating_totals"]


def test_comment_tables_are_consistent_after_restart(
    spark, awkward_dir, output_dir, stopping_at
):
    with stopping_at("comment_activity"):
        content.stream_comment_views(spark, awkward_dir, output_dir)
    by_user = collect_sorted_tuples(
        content.stream_comment_views(spark, awkward_dir, output_dir), "commentid"
    )
    assert (
        collect_sorted_tuples(
            read_output_table(spark, output_dir, "comments_by_video"), "commentid"
        )
        == by_user
    )
    assert (
        collect_sorted_tuples(
            read_output_table(spark, output_dir, "comment_activity"), "activity_id"
        )
        == by_user
    )
    quarantined = collect_sorted_tuples(
        read_output_table(spark, output_dir, "quarantine"), "commentid"
    )
    assert sorted(by_user + quarantined) == sorted(
        {(row["commentid"],) for row in read_raw_rows(awkward_dir, "video_comments")}
    )


def test_future_dated_event_does_not_drop_late_event_within_tolerance(
    spark, site, output_dir
):
    def make_view_event(event_number, arrival_time, offset_hours):
        event_time = parse_utc(arrival_time) + timedelta(hours=offset_hours)
        return dict(
            activity_id=uid(event_number),
            activity_type="view",
            videoid="v",
            activity_timestamp=event_time,
            received_at=parse_utc(arrival_time),
        )

    events = [
        make_view_event(1, "2024-12-01T10:00", 2),
        make_view_event(2, "2024-12-01T10:00:00.000001", -2),
        make_view_event(3, "2024-12-01T20:00", 0),
    ]
    events += [make_view_event(4, "2024-12-01T20:00:01", -12)]
    result = activity.stream_hourly_engagement(
        spark, site(user_activity=events), output_dir, batches=4
    )
    assert collect_sorted_tuples(result, "hour", "views") == [(8, 1), (12, 1), (20, 1)]
    assert [
        read_output_table(spark, output_dir, name).count()
        for name in ("finished_hours", "open_hours")
    ] == [2, 1]
    assert collect_sorted_tuples(
        read_output_table(spark, output_dir, "untimely_events"), "activity_id"
    ) == [(uid(4),)]


def test_video_ttl_expires_between_runs_without_new_changes(spark, site, output_dir):
    insert = dict(
        change_id=1,
        videoid="v",
        write_time=parse_utc("2024-06-01"),
        change_type="insert",
        ttl_seconds=60,
    )
    data_dir = site(video_changes=[insert])
    assert (
        content.stream_video_expiry(
            spark, data_dir, output_dir, as_of="2024-06-01T00:00:59"
        ).count()
        == 1
    )
    assert (
        content.stream_video_expiry(
            spark, data_dir, output_dir, as_of="2024-06-01T00:01:00"
        ).count()
        == 0
    )


def test_stream_restores_session_config_and_stops_queries(spark, awkward_dir):
    original_conf = spark.conf.getAll
    activity.stream_playback_counters(spark, awkward_dir)
    assert spark.conf.getAll == original_conf and not spark.streams.active
