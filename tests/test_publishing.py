"""Tests for exported files, read back with Python's standard parsers, and for the side outputs of other jobs."""

from __future__ import annotations

import csv
import json
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from clipyard.functions.identifiers import packed_id, unpacked_id
from clipyard.operators.integrity import PUBLISHED_FOREIGN_KEYS
from clipyard.plans import (
    catalog,
    comments,
    engagement,
    graph,
    privacy,
    publishing,
    quality,
    search,
    staging,
    tags,
)
from clipyard.plans.importing import import_published_tables
from clipyard.plans.loading import load_csv_tables
from clipyard.sources import layouts
from clipyard.sources.files import read_typed_csv
from clipyard.sources.formats import BULK_CSV
from tests.support import (
    parse_utc,
    read_raw_rows,
    report,
    collect_dicts,
    read_output_table,
    list_output_files,
    read_output_json,
    make_time_uuid,
    collect_sorted_tuples,
)


def read_output_csv(output_dir: str, name: str) -> list[dict]:
    rows = []
    for path in list_output_files(output_dir, name):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(
                file, escapechar="\\", doublequote=False, strict=True
            )
    return rows


@pytest.mark.parametrize("data_dir", ["sample", "awkward", "empty"], indirect=True)
def test_csv_export_matches_source_videos(spark, data_dir, output_dir):
    exported_by_id = {
        row["videoid"]: row
        for row in collect_dicts(
            publishing.export_videos_csv(spark, data_dir, output_dir)
        )
    }
    videos = read_raw_rows(data_dir, "videos")
    assert exported_by_id == {
        row["videoid"]: row for row in read_output_csv(output_dir, "videos")
    }
    assert len(exported_by_id) == len(videos)
    text_columns = (
        "description",
        "location",
        "name",
        "preview_image_location",
        "content_rating",
        "category",
        "language",
    )
    for video in videos:
        cells = exported_by_id[video["videoid"]]
        for name in text_columns:
            assert (
                cells[name]
                == re.sub("[ \t\r\n]+", " ", video[name] or "")
                .replace('"', "'")
                .strip()
            )
        added_date = video["added_date"]
        tag_list = video["tags"]
        vector = video["content_features"]
        assert cells["added_date"] == (
            added_date.isoformat(timespec="milliseconds")[:-6] + "Z"
            if added_date
            else ""
        )
        assert cells["userid"] == (video["userid"] or "")
        assert cells["location_type"] == (
            "" if video["location_type"] is None else str(video["location_type"])
        )
        assert json.loads(cells["tags"] or "null") == (
            None if tag_list is None else sorted(set(tag_list) - {None})
        )
        parsed_vector = np.array(
            json.loads(cells["content_features"] or "null"), dtype=np.float32
        )
        assert np.array_equal(
            parsed_vector, np.array(vector, dtype=np.float32), equal_nan=True
        )
    quoted_row_pattern = re.compile(rb'"(\\.|[^"\\])*"(,"(\\.|[^"\\])*"){12}')
    assert all(
        quoted_row_pattern.fullmatch(line)
        for path in list_output_files(output_dir, "videos")
        for line in path.read_bytes().splitlines()
    )


def test_json_lines_export_writes_explicit_nulls(spark, site, output_dir):
    publishing.export_videos_json_lines(
        spark, site(videos=[dict(videoid="a", name="", tags=[None, "x"])]), output_dir
    )
    null_fields = dict.fromkeys(
        ["added_date", "description", "content_features", "userid"]
    )
    assert read_output_json(output_dir, "videos") == [
        dict(videoid="a", name="", tags=[None, "x"]) | null_fields
    ]


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_published_files_are_complete_and_consistent(spark, data_dir, output_dir):
    counts = dict(
        collect_sorted_tuples(publishing.build_dataset(spark, data_dir, output_dir))
    )
    tables = {
        name: read_output_csv(output_dir, name) for name in layouts.PUBLISHED_LAYOUTS
    }
    key_collisions = {
        (key,): count
        for _, key, count in collect_sorted_tuples(
            read_output_table(spark, output_dir, "coinciding_keys")
        )
    }
    for name, rows in tables.items():
        layout = layouts.PUBLISHED_LAYOUTS[name]
        assert list(rows[0]) == list(layout.columns)
        key_counts = Counter(
            tuple(row[column] for column in layout.key) for row in rows
        )
        assert counts[name] == len(rows) and all(
            count == key_collisions.get(key, 1) for key, count in key_counts.items()
        )
        assert all(part == part.strip() for key in key_counts for part in key)
    used_tags = {
        tag
        for row in tables["videos"]
        for tag in json.loads(row["tags"] or "[]")
        if tag
    }
    assert used_tags <= {row["tag"] for row in tables["tags"]}
    for table, column, parent in PUBLISHED_FOREIGN_KEYS:
        assert {row[column] for row in tables[table]} <= {
            row[column] for row in tables[parent]
        }
    rating_sum = sum(int(row["rating"]) for row in tables["video_ratings_by_user"])
    assert (
        sum(int(row["rating_total"]) for row in tables["video_ratings"]) == rating_sum
    )
    rejected_df = read_output_table(spark, output_dir, "set_aside").filter(
        "table_name = 'videos'"
    )
    assert (
        rejected_df.count()
        == len(read_raw_rows(data_dir, "videos")) - counts["videos"]
        > 0
    )

    preferences_dir = str(list_output_files(output_dir, "user_preferences")[0].parent)
    reloaded = collect_sorted_tuples(
        read_typed_csv(spark, preferences_dir, layouts.PREFERENCES, BULK_CSV),
        "userid",
        "tag_preferences",
    )
    weights = {
        row["userid"]: json.loads(row["tag_preferences"])
        for row in tables["user_preferences"]
    }
    assert {userid: dict(entries) for userid, entries in reloaded} == weights


def test_published_tag_and_user_vectors_are_derived_from_video_vectors(
    spark, site, output_dir
):
    video_rows = [
        ("a", [1, 0], ["both", " x"]),
        ("b", [0, 1], ["both", "x"]),
        ("c", None, ["none"]),
    ]
    data_dir = site(
        user_profiles=[dict(userid="u"), dict(userid="idle")],
        videos=[
            dict(videoid=id, userid="u", content_features=vector, tags=tag_list)
            for id, vector, tag_list in video_rows
        ],
        user_ratings=[
            dict(userid="u", videoid="a", rating=3),
            dict(userid="u", videoid="b", rating=4),
        ],
    )
    publishing.build_dataset(spark, data_dir, output_dir, dimension=2)
    assert sorted(
        (row["tag"], row["tag_vector"]) for row in read_output_csv(output_dir, "tags")
    ) == [
        ("both", "[0.70710677, 0.70710677]"),
        ("none", ""),
        ("x", "[0.0, 1.0]"),
        ("x", "[1.0, 0.0]"),
    ]
    preferences = {
        row["userid"]: row["preference_vector"]
        for row in read_output_csv(output_dir, "user_preferences")
    }
    assert preferences == {"u": "[0.6, 0.8]", "idle": ""}
    assert collect_sorted_tuples(
        read_output_table(spark, output_dir, "coinciding_keys")
    ) == [("tag", "x", 2)]


def test_published_tag_vectors_include_all_vectors_of_duplicate_video_ids(
    spark, site, output_dir
):
    video_rows = [
        ("a", "u", [3, 0], ["kept"]),
        ("a", "gone", [0, 4], ["lost"]),
        ("b", "gone", [1, 1], ["kept"]),
    ]
    video_rows += [
        ("c", "u", [4, 0], ["one"]),
        ("c", "u", [0, 3], ["two"]),
        (None, "u", [1, 0], ["nameless"]),
    ]
    videos = [
        dict(zip(("videoid", "userid", "content_features", "tags"), video))
        for video in video_rows
    ]
    publishing.build_dataset(
        spark,
        site(user_profiles=[dict(userid="u")], videos=videos),
        output_dir,
        dimension=2,
    )
    tag_vectors = {
        row["tag"]: row["tag_vector"] for row in read_output_csv(output_dir, "tags")
    }
    assert tag_vectors == dict(
        kept="[0.6, 0.8]", one="[0.8, 0.6]", two="[0.8, 0.6]", nameless=""
    )


def test_packed_ids_round_trip_without_collisions(spark):
    uuid = "61626364-6566-6768-696a-6b6c6d6e6f70"
    raw_ids = [
        uuid,
        uuid.upper(),
        f"{uuid}\n",
        "abcdefghijklmnop",
        "\0abcdefghijklmno",
        "é" * 8,
        "a" * 15,
        "",
        None,
    ]
    ids_df = spark.createDataFrame(enumerate(raw_ids), "number int, id string")
    rows = ids_df.select(
        "number", packed_id(ids_df.id), unpacked_id(packed_id(ids_df.id))
    ).collect()
    _, packed, unpacked = zip(*sorted(rows))
    assert (
        len(packed[0]) == 16
        and len(set(packed)) == len(raw_ids)
        and list(unpacked) == raw_ids
    )


def test_published_dataset_round_trips_through_import_and_load(
    spark, sample_dir, tmp_path
):
    published_dir, import_dir, loaded_dir = (
        str(tmp_path / name) for name in ("published", "other site", "loaded")
    )
    counts = collect_sorted_tuples(
        publishing.build_dataset(spark, sample_dir, published_dir)
    )
    import_published_tables(spark, import_dir, published_dir)
    quality.validate_csv_foreign_keys(spark, import_dir, strict=True)
    assert (
        collect_sorted_tuples(
            load_csv_tables(spark, import_dir, loaded_dir), "table_name", "loaded"
        )
        == counts
    )

    source_vectors = {
        video["videoid"]: video["content_features"]
        for video in read_raw_rows(sample_dir, "videos")
    }
    loaded_videos = collect_dicts(
        read_output_table(spark, loaded_dir, "videos").dropna(subset="content_features")
    )
    assert len(loaded_videos) > 300 and all(
        video["content_features"] == source_vectors[video["videoid"]]
        for video in loaded_videos
    )


@pytest.mark.parametrize(
    ("job", "table", "order"),
    [
        (
            catalog.latest_videos_per_day,
            "videos_by_day",
            ["day", "-added_date", "videoid"],
        ),
        (catalog.user_videos_view, "user_videos", ["userid", "-added_date", "videoid"]),
        (engagement.activity_timeline, "activity_timeline", ["userid", "position"]),
        (engagement.engagement_rollup, "video_engagement", ["videoid", "day", "hour"]),
        (search.build_search_index, "search_index", ["term", "videoid"]),
        (
            staging.mark_imported_listings,
            "import_queue",
            ["sourceid", "-published_at", "video_id"],
        ),
        (tags.tag_counts_by_letter, "tags_by_letter", ["first_letter", "tag"]),
        (tags.videos_by_tag_view, "videos_by_tag", ["tag", "videoid"]),
    ],
)
def test_lookup_tables_are_sorted_within_each_file(
    spark, sample_dir, output_dir, job, table, order
):
    job(spark, sample_dir, output_dir)
    sort_keys = [
        (name.lstrip("-"), "descending" if name.startswith("-") else "ascending")
        for name in order
    ]
    arrow_tables = [
        pq.ParquetFile(path).read() for path in list_output_files(output_dir, table)
    ]
    assert arrow_tables and all(
        arrow_table.equals(arrow_table.sort_by(sort_keys))
        for arrow_table in arrow_tables
    )


def test_invalid_changes_are_deduplicated_and_quarantined(spark, site, output_dir):
    cases = [
        ("update", "{}"),
        ("update", '{"name'),
        ("insert", None),
        ("merge", "{}"),
        ("delete", None),
        ("add_tags", None),
    ]
    changes = [
        dict(
            change_id=i,
            videoid="v",
            write_time=parse_utc("2024-01-01"),
            change_type=change_type,
            payload=payload,
        )
        for i, (change_type, payload) in enumerate(cases)
    ]
    catalog.apply_video_changes(spark, site(video_changes=changes * 2), output_dir)
    assert collect_sorted_tuples(
        read_output_table(spark, output_dir, "quarantine"), "change_id", "reason"
    ) == [
        (1, "bad_payload"),
        (2, "bad_payload"),
        (3, "unknown_type"),
    ]


def test_deletion_report_counts_deleted_comments(spark, site, output_dir):
    comment_rows = [
        dict(
            commentid=make_time_uuid(parse_utc(f"2024-01-0{day}")),
            videoid="v",
            comment=str(day),
        )
        for day in (1, 2, 3)
    ]
    delete_event = dict(
        change_id=1,
        videoid="v",
        write_time=parse_utc("2024-01-02"),
        change_type="delete",
    )
    comments.delete_comment_ranges(
        spark,
        site(video_comments=comment_rows * 2, video_changes=[delete_event]),
        output_dir,
    )
    assert report(spark, output_dir, "deletion_report") == [dict(deleted=2, kept=1)]
    assert collect_sorted_tuples(
        read_output_table(spark, output_dir, "comments"), "comment"
    ) == [("3",)]


def test_build_graph_counts_dangling_edges(spark, site, output_dir):
    ratings = [
        dict(userid=user, videoid=video, rating=5) for user, video in ("uv", "ux", "xv")
    ]
    data_dir = site(
        user_profiles=[dict(userid="u")],
        videos=[dict(videoid="v", name="V", tags=["t"])],
        user_ratings=ratings,
    )
    graph.build_graph(spark, data_dir, output_dir)
    dropped_counts = {
        row["label"]: row["dropped"]
        for row in report(spark, output_dir, "dropped_edges")
    }
    assert dropped_counts == dict(rated=2, uploaded=1, taggedWith=0)
    assert collect_sorted_tuples(
        read_output_table(spark, output_dir, "video_vertices"), "id", "name"
    ) == [("v", "V")]


def test_unmasked_read_returns_raw_values(spark, site):
    # Synthetic account; these are not real credentials.
    account = dict(
        userid="u", email="ann@x.example", password="secret", account_status="active"
    )
    data_dir = site(
        user_profiles=[account],
        user_credentials=[account],
        videos=[dict(videoid="v", userid="u")],
    )
    unmasked_df = privacy.masked_accounts(spark, data_dir, unmasked=True)
    assert collect_sorted_tuples(
        unmasked_df, "email_masked", "email_redacted", "password_hash"
    ) == [("ann@x.example", "ann@x.example", "secret")]
    assert collect_sorted_tuples(
        privacy.account_contributions(spark, data_dir, emails=["ann@x.example"]), "kind"
    ) == [("upload",)]


def test_account_contributions_returns_no_rows_for_empty_email_list(spark, site):
    suspended_user = dict(userid="u", account_status="suspended")
    data_dir = site(
        user_profiles=[suspended_user], videos=[dict(videoid="v", userid="u")]
    )
    assert privacy.account_contributions(spark, data_dir, emails=[]).count() == 0


def test_rendering_raises_on_missing_published_column(spark):
    with pytest.raises(ValueError, match="lack count"):
        layouts.TAG_COUNTS.rendered(spark.range(1).toDF("tag"))
