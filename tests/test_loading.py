"""Tests for the CSV load jobs: output tables, quarantined rows, reports and rerun behavior.

All data is synthetic, including the email addresses, passwords, card numbers and malformed lines.
"""

from __future__ import annotations

import csv

import pytest

from clipyard.operators.integrity import DataQualityError
from clipyard.plans import documents, embedding, loading, migration, privacy, quality
from clipyard.sources.formats import JSON_DOCUMENTS
from clipyard.sources.layouts import LOAD_LEVELS, PUBLISHED_LAYOUTS
from clipyard.sources.tables import Outputs
from tests.support import (
    assert_same_rows,
    delivery,
    report,
    collect_dicts,
    read_output_table,
    list_output_files,
    read_output_json,
    collect_sorted_tuples,
    uid,
)

A, B = uid(1), uid(2)
NOON = "2024-05-01T12:00:00Z"


def test_full_load_upserts_sums_counters_and_quarantines_in_dependency_order(
    spark, site, output_dir
):
    lines = delivery(
        users=[
            "userid,firstname",
            f"{A},First",
            f"{A.upper()},Second",
            "7,Bad",
            ",Nobody",
            f'{B},"open',
        ],
        tag_counts=["tag,count", "a,2", "a,2", "a,-1", "a,x"],
    )
    data_dir = site(csv_lines=lines)
    loading.load_csv_tables(spark, data_dir, output_dir)
    mtimes_by_level = [
        [
            list_output_files(output_dir, layout.name)[0].stat().st_mtime
            for layout in level
        ]
        for level in LOAD_LEVELS.values()
    ]
    assert all(
        max(lower) <= min(higher)
        for lower, higher in zip(mtimes_by_level, mtimes_by_level[1:])
    )

    summary_df = loading.load_csv_tables(
        spark, data_dir, output_dir, max_errors=1
    ).filter("failed > 0")
    assert collect_sorted_tuples(summary_df) == [
        ("tag_counts", 5, 3, 1, False),
        ("users", 1, 2, 3, True),
    ]
    assert collect_sorted_tuples(
        read_output_table(spark, output_dir, "users"), "userid", "firstname", "email"
    ) == [(A, "Second", None)]
    assert collect_sorted_tuples(
        read_output_table(spark, output_dir, "tag_counts")
    ) == [("a", 3)]
    assert collect_sorted_tuples(
        read_output_table(spark, output_dir, "quarantine"), "line_id", "reason", "line"
    ) == [
        (2, "bad_userid", "7,Bad"),
        (3, "missing_userid", ",Nobody"),
        (4, "malformed_record", f'{B},"open'),
        (8, "bad_count", "a,x"),
    ]
    assert report(spark, output_dir, "load_status") == [
        dict(has_failures=True, over_limit=True)
    ]


def test_strict_mode_raises_after_writing_reports(spark, site, output_dir):
    data_dir = site(csv_lines=delivery(users=["userid", A, "7"]))
    with pytest.raises(DataQualityError, match="more than 0 lines"):
        loading.load_csv_tables(
            spark, data_dir, output_dir, "users", max_errors=0, strict=True
        )
    with pytest.raises(DataQualityError, match="did not pass"):
        quality.validate_csv_foreign_keys(spark, data_dir, output_dir, strict=True)
    assert collect_sorted_tuples(
        read_output_table(spark, output_dir, "quarantine"), "line"
    ) == [("7",)]
    assert report(spark, output_dir, "verdict")[0]["absent_files"] == ["videos"]


def test_loads_single_table(spark, sample_dir, output_dir):
    assert collect_sorted_tuples(
        loading.load_csv_tables(spark, sample_dir, output_dir, "videos"), "table_name"
    ) == [("videos",)]
    assert [
        name
        for name in PUBLISHED_LAYOUTS
        if Outputs(spark, output_dir).table(name).exists()
    ] == ["videos"]
    with pytest.raises(ValueError, match="unknown table"):
        loading.load_csv_tables(spark, sample_dir, output_dir, "clips")


@pytest.mark.parametrize("stop", ["counter_increments", "tag_counts"])
def test_counter_increments_apply_exactly_once_across_failures_and_deliveries(
    spark, site, output_dir, stopping_at, stop
):
    def load_counters(*lines, **other_files):
        data_dir = site(
            csv_lines=delivery(**other_files, tag_counts=["tag,count", *lines])
        )
        return collect_sorted_tuples(
            loading.load_counters_csv(spark, data_dir, output_dir),
            "counter_key",
            "total",
        )

    with stopping_at(stop):
        load_counters("a,1", "a,1", "b,2")
    assert load_counters(
        "a,1", "a,1", "b,2", comments=["comment", "shifts the ids of the lines"]
    ) == [("a", 2), ("b", 2)]
    assert (
        load_counters("a,1", "b,7")
        == [("a", 3), ("b", 9)]
        == collect_sorted_tuples(read_output_table(spark, output_dir, "tag_counts"))
    )


def test_reloading_named_delivery_applies_only_new_and_corrected_lines(
    spark, site, output_dir
):
    def load_counters(delivery_name, *lines):
        data_dir = site(csv_lines=delivery(tag_counts=["tag,count", *lines]))
        return collect_sorted_tuples(
            loading.load_counters_csv(spark, data_dir, output_dir, delivery_name),
            "total",
        )

    assert load_counters("monday", "a,x", "a,1") == [(1,)]
    assert load_counters("monday", "a,10", "a,1", "a,100") == [(111,)]
    assert load_counters("tuesday", "a,10", "a,1", "a,100") == [(222,)]


def test_rating_overflow_rejects_row_and_nulled_cells_are_counted(
    spark, site, output_dir
):
    lines = delivery(
        video_ratings_by_user=[
            "videoid,userid,rating",
            f"{A},{B},5",
            f"{A},{B},3000000000",
        ],
        tags=["tag,tag_vector,related_tags", 'a,"[1,2]",{', 'b,"[3,4]",', "c,[5],null"],
    )
    summary_df = loading.load_csv_tables(
        spark, site(csv_lines=lines), output_dir
    ).filter("loaded > 0")
    assert collect_sorted_tuples(summary_df, "table_name", "loaded", "failed") == [
        ("tags", 3, 0),
        ("video_ratings_by_user", 1, 1),
    ]
    assert collect_sorted_tuples(
        read_output_table(spark, output_dir, "video_ratings_by_user"), "rating"
    ) == [(5,)]
    assert collect_sorted_tuples(
        read_output_table(spark, output_dir, "tags"), "tag_vector"
    ) == [(None,), ([1, 2],), ([3, 4],)]
    nulled_counts = [
        tuple(row.values()) for row in report(spark, output_dir, "nulled_cells")
    ]
    assert nulled_counts == [("tags", "related_tags", 1), ("tags", "tag_vector", 1)]


def test_row_count_check_fails_on_missing_rows_or_tables(spark, site, output_dir):
    users = ["userid", A, A.upper(), "7"]
    loading.load_csv_tables(
        spark, site(csv_lines=delivery(users=users)), output_dir, "users"
    )

    def check_row_counts(lines, **options):
        counts_df = quality.row_count_report(
            spark, site(csv_lines=delivery(users=lines)), output_dir, **options
        )
        return collect_sorted_tuples(
            counts_df.filter("table_name IN ('users', 'videos')")
        )

    assert check_row_counts(users + [B]) == [
        ("users", 1, 2, 2, False),
        ("videos", None, 0, 0, False),
    ]
    assert check_row_counts(users + [B], expected={"users": (1, 5)})[0] == (
        "users",
        1,
        1,
        5,
        True,
    )
    with pytest.raises(
        DataQualityError, match="user_preferences, video_playback_stats"
    ):
        check_row_counts(users, strict=True)


def test_dry_run_of_sample_has_expected_row_counts(spark, sample_dir):
    counts = collect_sorted_tuples(
        quality.row_count_report(spark, sample_dir), "table_name", "as_expected"
    )
    assert counts == [(name, True) for name in sorted(PUBLISHED_LAYOUTS)]


def test_embeds_source_text_of_each_mapped_table(spark, site, output_dir):
    weights = '"{""b"": 1, ""\\u0061"": 2, ""b"": 3}"'
    lines = delivery(
        videos=[
            "videoid,description,content_features",
            f"{A},old,",
            f"{A.upper()},b a,[9]",
            f"{B}, ,[9]",
            "7,x,",
        ],
        user_preferences=[
            "userid,tag_preferences",
            f"{A},{weights}",
            f"{B},{{",
            f'{uid(3)},"{{""z"": 1}}"',
        ],
        tags=["tag,category", "one,General", "two,", "null,", "cut"],
    )
    rows = collect_sorted_tuples(
        embedding.embed_csv_delivery(spark, site(csv_lines=lines), output_dir)
    )
    assert [(*row[:4], len(row[4] or [])) for row in rows] == [
        ("tags", "one", "tag_vector", "one", 8),
        ("tags", "two", "tag_vector", "two", 8),
        ("user_preferences", A, "preference_vector", "b a", 16),
        ("user_preferences", B, "preference_vector", None, 0),
        ("user_preferences", uid(3), "preference_vector", "z", 16),
        ("videos", A, "content_features", "b a", 16),
        ("videos", B, "content_features", " ", 0),
    ]
    videos_df = read_output_table(spark, output_dir, "videos")
    assert videos_df.columns == list(PUBLISHED_LAYOUTS["videos"].columns)
    assert collect_sorted_tuples(videos_df, "content_features") == [
        (None,),
        (rows[2][4],),
    ] and any(rows[2][4])
    counts = [
        tuple(row.values()) for row in report(spark, output_dir, "embedding_report")
    ]
    assert counts == [
        ("tags", 2, 2, 2),
        ("user_preferences", 3, 0, 2),
        ("videos", 2, 1, 1),
    ]

    mapping = {"notes": dict(key="title", text="text", vector_column="vector", size=16)}
    embedding.embed_csv_delivery(
        spark,
        site(csv_lines=delivery(notes=["title,text", "t,b a"])),
        output_dir,
        mapping,
    )
    assert collect_dicts(read_output_table(spark, output_dir, "notes")) == [
        dict(title="t", text="b a", vector=rows[2][4])
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (loading.merge_users_csv, "user_profiles"),
        (loading.register_credentials_if_absent, "user_credentials"),
        (migration.migrate_comments, "comments"),
        (migration.migrate_latest_videos, "latest_videos"),
    ],
)
def test_interrupted_run_or_rerun_leaves_table_unchanged(
    spark, awkward_dir, empty_dir, output_dir, stopping_at, job, table
):
    job(spark, awkward_dir, output_dir)
    initial_rows = collect_sorted_tuples(read_output_table(spark, output_dir, table))
    with stopping_at(table):
        job(spark, empty_dir, output_dir)
    assert initial_rows
    assert_same_rows(
        collect_sorted_tuples(read_output_table(spark, output_dir, table)), initial_rows
    )
    job(spark, awkward_dir, output_dir)
    assert_same_rows(
        collect_sorted_tuples(read_output_table(spark, output_dir, table)), initial_rows
    )
    assert read_output_table(spark, output_dir, "quarantine").count() > 0


def test_register_credentials_keeps_existing_rows_and_inserts_first_per_email(
    spark, site, output_dir
):
    lines = delivery(
        user_credentials=[
            "email,password",
            "a@x.example,two",
            "b@x.example,three",
            "b@x.example,four",
            ",five",
        ]
    )
    data_dir = site(
        csv_lines=lines, user_credentials=[dict(email="a@x.example", password="one")]
    )
    loading.register_credentials_if_absent(spark, data_dir, output_dir)
    assert collect_sorted_tuples(
        read_output_table(spark, output_dir, "user_credentials"), "password"
    ) == [("one",), ("three",)]
    assert collect_sorted_tuples(
        read_output_table(spark, output_dir, "quarantine"), "reason", "line"
    ) == [("missing_email", None)]


def test_card_numbers_do_not_leak_into_output_or_quarantine(spark, site, output_dir):
    card_number = "0000 9999 8888 7777"
    lines = delivery(
        payment_info=[
            "userid,payment_id,card_number",
            f"{A},{B},{card_number}",
            f"x,{B},{card_number}",
            f"{A},{card_number}",
        ]
    )
    privacy.masked_payment_info(spark, site(csv_lines=lines), output_dir)
    outputs = [
        collect_dicts(read_output_table(spark, output_dir, name))
        for name in ("payment_info", "quarantine")
    ]
    assert list(map(len, outputs)) == [1, 2] and "9999" not in str(outputs)


def test_convert_set_literals_preserves_headers_and_is_idempotent(
    spark, site, output_dir
):
    lines = delivery(
        videos=["name,tags", '"{not, a set}","{""a"",""b""}"', " x ,null", "cut"]
    )
    lines += [dict(line_id=9, file_name="videos", header_line="tags", line="{}")]
    loading.convert_set_literals(spark, site(csv_lines=lines), output_dir)
    files = sorted(
        path.read_text().splitlines()
        for path in list_output_files(output_dir, "converted")
    )
    assert [list(csv.reader(file)) for file in files] == [
        [["name", "tags"], ["{not, a set}", '["a","b"]'], [" x ", "null"]],
        [["tags"], ["[]"]],
    ]
    assert report(spark, output_dir, "conversion_report") == [
        dict(file_name="videos", written=3, converted=2, skipped=1)
    ]
    assert (
        loading.convert_set_literals(spark, site(csv_lines=delivery(videos=files[0])))
        .filter("changed")
        .count()
        == 0
    )


def test_video_documents_nest_counters_and_omit_nulls(spark, site, output_dir):
    lines = delivery(
        videos=[
            "videoid,added_date,name,tags,content_features",
            f'{A},{NOON},,"{{""a""}}","{[0.5] * 16}"',
            f"{B},never,,,",
        ],
        video_playback_stats=["videoid,views", f"{A},1", f"{A},7"],
    )
    data_dir = site(csv_lines=lines)
    documents.load_video_documents(spark, data_dir, output_dir)
    assert read_output_json(output_dir, "videos") == [
        {
            "_id": A,
            "videoid": A,
            "added_date": "2024-05-01T12:00:00.000000Z",
            "tags": ["a"],
            "$vector": [0.5] * 16,
            "stats": {"views": 7},
        }
    ]
    assert report(spark, output_dir, "document_report") == [
        dict(collection_name="videos", loaded=1, failed=1)
    ]
    assert collect_sorted_tuples(
        read_output_table(spark, output_dir, "quarantine"), "line_id", "reason"
    ) == [(1, "bad_added_date")]
    assert documents.load_video_documents(spark, data_dir, output_dir).count() == 1
    assert spark.read.json(f"{output_dir}/videos").count() == 1


def test_loads_single_collection(spark, site, output_dir):
    lines = delivery(
        tags=["tag,related_tags", "a,{}"],
        tag_counts=["tag,count", "a,3"],
        users=["userid", A],
    )
    documents.load_document_collections(
        spark, site(csv_lines=lines), output_dir, "tags"
    )
    assert read_output_json(output_dir, "tags") == [
        {"_id": "a", "tag": "a", "related_tags": [], "usage": {"count": 3}}
    ]
    assert not Outputs(spark, output_dir).table("users", JSON_DOCUMENTS).exists()


def test_foreign_key_validation_reports_missing_files_and_violations(
    spark, site, output_dir
):
    def run_validation(**files):
        quality.validate_csv_foreign_keys(
            spark, site(csv_lines=delivery(**files)), output_dir
        )
        return tuple(report(spark, output_dir, "verdict")[0].values())

    users = ["userid", A]
    videos = ["videoid,userid", f"{B},{A}"]
    assert run_validation(users=users, videos=videos) == ([], 0, True)
    assert run_validation(users=users) == (["videos"], 0, False)
    assert run_validation(users=users, videos=videos + [f"{B},{B}"] * 7) == (
        [],
        7,
        False,
    )
    (file_report,) = report(spark, output_dir, "violations_by_file")
    assert file_report["violations"] == 7 and [
        example["line_id"] for example in file_report["examples"]
    ] == [2, 3, 4, 5, 6]
