"""End-to-end job tests on small synthetic inputs with hand-computed results, covering ties, nulls and boundaries."""

from __future__ import annotations

import json
import math
from datetime import date

import pytest

from clipyard.plans import (
    catalog,
    comments,
    documents,
    engagement,
    loading,
    migration,
    moderation,
    quality,
    ratings,
    search,
    staging,
    tags,
    vectors,
)
from tests.support import (
    parse_utc,
    delivery,
    make_time_uuid,
    collect_sorted_tuples,
    uid,
)

A, B, C, D = map(uid, range(1, 5))
FIRST, SECOND, THIRD = (parse_utc(f"2024-12-0{day}") for day in (1, 2, 3))
VIDEOS_2D = [
    dict(videoid=id, content_features=v)
    for id, v in [(A, [8, 6]), (B, [4, 3]), (C, [1, 0]), (D, [0, 0])]
]
TAGS_2D = [
    dict(tag="east", tag_vector=[2, 0]),
    dict(tag="broken", tag_vector=[1, None]),
]


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def test_expire_videos_drops_rows_at_ttl_boundary_and_floors_seconds(spark, site):
    videos = table(
        "videoid ttl_policy added_date",
        ("gone", "test", parse_utc("2024-12-25")),
        ("last", "test", parse_utc("2024-12-25T00:00:00.5")),
        ("new", "test", parse_utc("2025-01-01")),
        ("odd", "Premium", parse_utc("2025-01-01")),
        ("old", "none", parse_utc("2000-01-01")),
        ("paid", "premium", parse_utc("2024-01-03")),
        ("undated", "test", None),
    )
    assert collect_sorted_tuples(
        catalog.expire_videos(spark, site(videos=videos)),
        "videoid",
        "seconds_left",
        "expiring_soon",
    ) == [
        ("last", 0, True),
        ("new", 604_800, False),
        ("odd", 15_552_000, False),
        ("old", None, False),
        ("paid", 86_400, True),
        ("undated", None, False),
    ]


def test_user_comments_are_ranked_newest_first(spark, site):
    old_id = make_time_uuid(FIRST)
    new_id = make_time_uuid(THIRD)
    comment_rows = table(
        "commentid userid videoid",
        (old_id, "u", "v"),
        (new_id, "u", "w"),
        (make_time_uuid(SECOND), None, "v"),
    )
    result_df = comments.user_comments_view(
        spark, site(video_comments=comment_rows * 2)
    )
    assert collect_sorted_tuples(result_df, "userid", "position", "commented_at") == [
        ("u", 1, THIRD),
        ("u", 2, FIRST),
    ]


def test_sentiment_summary_ignores_out_of_range_scores(spark, site):
    scores = [
        ("u", 0.0),
        ("u", 0.25),
        (None, 0.5),
        ("x", -1.0),
        ("x", math.nan),
        ("x", None),
    ]
    comment_rows = [
        dict(commentid=str(i), videoid="v", userid=user, sentiment_score=s)
        for i, (user, s) in enumerate(scores)
    ]
    assert collect_sorted_tuples(
        comments.comment_sentiment_summary(spark, site(video_comments=comment_rows * 2))
    ) == [
        ("user", "u", 2, 2, 0.125, 0.5),
        ("user", "x", 3, 0, None, None),
        ("video", "v", 6, 3, 0.25, 1 / 3),
    ]


def test_negative_comments_excludes_already_flagged_comments(spark, site):
    scores = [
        ("a", "v", 0.0),
        ("b", "v", 0.25),
        ("c", "gone", 0.125),
        ("d", "v", 0.125),
        ("e", "v", -1.0),
    ]
    data_dir = site(
        video_comments=table("commentid videoid sentiment_score", *scores) * 2,
        videos=[dict(videoid="v", name="V", userid="owner")],
        content_moderation=[
            dict(contentid="d", content_type="video", status="approved")
        ],
    )
    actual = collect_sorted_tuples(
        comments.negative_comments(spark, data_dir),
        "commentid",
        "video_name",
        "uploaderid",
    )
    assert actual == [("a", "V", "owner"), ("c", None, None)]


def test_document_filters_use_exclusive_thresholds_and_last_counter_row(spark, site):
    lines = delivery(
        videos=[
            "videoid,added_date,tags",
            *(f'{id},2024-05-01T12:00:00Z,"[""tutorial""]"' for id in (A, B, C)),
        ],
        video_playback_stats=["videoid,views", f"{A},1001", f"{B},5000", f"{B},1000"],
        video_ratings=[
            "videoid,rating_counter,rating_total",
            f"{A},2,8",
            f"{B},2,9",
            f"{C},0,9",
        ],
    )
    actual = collect_sorted_tuples(
        documents.filter_video_documents(spark, site(csv_lines=lines)),
        "filter_name",
        "doc_id",
    )
    assert actual == [("popular", A), ("popular_with_tag", A), ("well_rated", B)]


@pytest.fixture
def busy_night(site):
    """Return a data directory with activity events around midnight, each duplicated."""
    events = table(
        "activity_id userid activity_type activity_timestamp",
        ("1", "u", "view", parse_utc("2024-12-01T23:45")),
        ("2", "u", "view", parse_utc("2024-12-01T23:59:59")),
        ("3", None, "view", parse_utc("2024-12-01T23:50")),
        ("4", "u", "VIEW", parse_utc("2024-12-01T23:44:59")),
        ("5", "x", "rate", SECOND),
    )
    return site(
        user_activity=events * 2,
        user_profiles=[dict(userid="u", account_status="active")],
    )


def test_user_day_activity_counts_events_by_type(spark, busy_night):
    assert collect_sorted_tuples(engagement.user_day_activity(spark, busy_night)) == [
        (
            "u",
            date(2024, 12, 1),
            3,
            2,
            0,
            0,
            0,
            0,
            1,
            parse_utc("2024-12-01T23:44:59"),
            parse_utc("2024-12-01T23:59:59"),
            "active",
        ),
        ("x", date(2024, 12, 2), 1, 0, 0, 1, 0, 0, 0, SECOND, SECOND, None),
    ]


def test_traffic_bucket_start_is_inclusive(spark, busy_night):
    assert collect_sorted_tuples(engagement.site_traffic(spark, busy_night)) == [
        (parse_utc("2024-12-01T23:30"), "VIEW", 1, 1),
        (parse_utc("2024-12-01T23:45"), "view", 3, 1),
        (SECOND, "rate", 1, 1),
    ]


def test_load_videos_keeps_last_valid_row_without_merging_columns(spark, site):
    lines = [
        "name,videoid,location_type,tags,userid,extra",
        f"Old,{A},1,,{B},",
        f'NULL,{A.upper()},,"{{""b"",""a"",""b""}}",nobody,x',
        f"Refused,{A},2147483648,,,",
        f" Padded ,{B},-0,[],,",
    ]
    loaded_df = loading.load_videos_csv(spark, site(csv_lines=delivery(videos=lines)))
    assert collect_sorted_tuples(
        loaded_df, "videoid", "name", "location_type", "tags", "userid"
    ) == [
        (A, None, None, ["a", "b"], None),
        (B, " Padded ", 0, [], None),
    ]


def test_load_preferences_handles_empty_and_invalid_maps(spark, site):
    lines = [
        "userid,tag_preferences,category_preferences",
        f'{A},"{{""b"":9,""a"":1,""b"":2}}",{{}}',
        f"{B},[1],",
    ]
    assert collect_sorted_tuples(
        loading.load_preferences_csv(
            spark, site(csv_lines=delivery(user_preferences=lines))
        )
    ) == [
        (A, "category_preferences", [], 0, None, None, 0, None),
        (A, "tag_preferences", ["a", "b"], 2, 1, 2, 3, 1.5),
        (B, "category_preferences", *[None] * 6),
        (B, "tag_preferences", *[None] * 6),
    ]


def test_reconcile_comment_views_compares_values_as_strings(spark, site):
    lines = delivery(
        comments=[
            "commentid,comment,sentiment_score",
            "A,old,",
            "a,same,null",
            "b,x,0.5",
            "c,x,",
        ],
        comments_by_user=[
            "comment,commentid,sentiment_score",
            "same,a,",
            ",b,0.50",
            "x,d,",
            "x,,",
        ],
    )
    assert collect_sorted_tuples(
        migration.reconcile_comment_views(spark, site(csv_lines=lines))
    ) == [
        ("b", "changed", ["comment", "sentiment_score"]),
        ("c", "missing", []),
        ("d", "extra", []),
    ]


def test_reconcile_tag_counts_corrects_only_mismatched_counters(spark, site):
    lines = delivery(
        videos=[
            "videoid,tags",
            f'{A},"[""right"",""right"",""new""]"',
            f'{B},"[""right""]"',
        ],
        tag_counts=["tag,count", "right,1", "right,1", "stale,3"],
    )
    corrections = collect_sorted_tuples(
        migration.reconcile_tag_counts(spark, site(csv_lines=lines))
    )
    assert corrections == [("new", 0, 1, 1), ("stale", 3, 0, -3)]


def test_moderation_defaults_fill_only_null_keys(spark, site):
    rows = table(
        "contentid flagid review_date",
        ("abc", None, None),
        ("abc", None, FIRST),
        ("abc", "", FIRST),
    )
    filled_df = moderation.fill_moderation_defaults(
        spark, site(content_moderation=rows)
    )
    # The MD5 of "abc" is 900150983cd24fb0d6963f7d28e17f72.
    generated_id = "90015098-3cd2-3fb0-9696-3f7d28e17f72"
    expected = [
        ("", FIRST, False),
        (generated_id, FIRST, True),
        (generated_id, parse_utc("2025-01-01"), True),
    ]
    assert (
        collect_sorted_tuples(filled_df, "flagid", "review_date", "defaulted")
        == expected
    )


@pytest.fixture
def flagged_site(site):
    """Return a data directory with three flagged items and unmask events, with each flag and event row duplicated."""
    flags = table(
        "contentid flagid content_type status review_date flagged_reason",
        ("v", "1", "video", "pending", FIRST, "spam"),
        ("v", "1", "video", "rejected", SECOND, None),
        ("v", "2", "video", "pending", SECOND, "é🙂"),
        ("c", None, "comment", "pending", None, "a"),
        ("c", None, "comment", "Approved", THIRD, "abc"),
        ("x", "3", None, None, None, None),
    )
    unmask_events = table(
        "unmask_id actor unmasked_at table_name column_name row_key",
        (1, "m", FIRST, "content_moderation", "flagged_reason", "v"),
        (2, "m", FIRST, "Content_Moderation", "flagged_reason", "v"),
        (3, "m", FIRST, "content_moderation", "flagged_reason", "c"),
        (4, "m", FIRST, "content_moderation", "flagged_reason", "never flagged"),
        (5, "m", parse_utc("2024-11-30"), "content_moderation", "flagged_reason", "v"),
        (6, None, FIRST, "user_profiles", "email", "u"),
    )
    return site(
        content_moderation=flags * 2,
        unmask_events=unmask_events * 2,
        videos=[dict(videoid="v", name="V", userid="owner")],
        video_comments=[dict(commentid="c", videoid="v", comment="C", userid="u")] * 2,
    )


def test_status_counts_use_latest_record_and_break_ties_by_max_status(
    spark, flagged_site
):
    assert collect_sorted_tuples(
        moderation.moderation_status_counts(spark, flagged_site)
    ) == [
        ("comment", "Approved", 1, THIRD),
        ("unknown", "unknown", 1, None),
        ("video", "rejected", 1, SECOND),
    ]


def test_moderation_queue_closes_flag_only_on_exact_flag_id_and_status_match(
    spark, flagged_site
):
    assert collect_sorted_tuples(moderation.moderation_queue(spark, flagged_site)) == [
        ("c", None, "comment", THIRD, "***", "C", "u"),
        ("v", "2", "video", SECOND, "**", "V", "owner"),
    ]


def test_moderation_audit_is_deduplicated_and_ranked_newest_first(spark, flagged_site):
    audit_rows = collect_sorted_tuples(
        moderation.moderation_audit(spark, flagged_site),
        "contentid",
        "position",
        "flagged_reason",
    )
    assert audit_rows == [
        ("c", 1, "***"),
        ("c", 2, "*"),
        ("v", 1, None),
        ("v", 2, "**"),
        ("v", 3, "****"),
        ("x", 1, None),
    ]


def test_unmask_audit_counts_reason_access_without_prior_flag(spark, flagged_site):
    assert collect_sorted_tuples(moderation.unmask_audit(spark, flagged_site)) == [
        (None, date(2024, 12, 1), "user_profiles", "email", 1, 1, 0),
        ("m", date(2024, 11, 30), "content_moderation", "flagged_reason", 1, 1, 1),
        ("m", date(2024, 12, 1), "content_moderation", "flagged_reason", 4, 3, 1),
    ]


def test_foreign_key_summary_counts_all_violations_and_lists_five_examples(spark, site):
    owners = ["u", None, "U", *"fedcba", "a"]
    videos = [dict(videoid=str(i), userid=owner) for i, owner in enumerate(owners)]
    summary = collect_sorted_tuples(
        quality.foreign_key_summary(
            spark, site(videos=videos, user_profiles=[dict(userid="u")])
        )
    )
    assert [row[2:] for row in summary[:6]] == [(0, 0, [], True)] * 6
    assert summary[6:] == [("videos", "userid", 1, 8, ["U", "a", "b", "c", "d"], False)]


def test_dataset_stats_distributions_exclude_zero_counts(spark, site):
    videos = table(
        "videoid userid tags",
        (A, "u", ["a", "A", ""]),
        (B, "u", ["a", None]),
        (C, "x", []),
        (D, None, []),
    )
    comment_rows = table(
        "commentid videoid", ("1", A), ("1", A), ("2", A), ("3", A), ("4", "gone")
    )
    data_dir = site(
        videos=videos, video_comments=comment_rows, user_profiles=[dict(userid="idle")]
    )
    assert collect_sorted_tuples(quality.dataset_stats(spark, data_dir)) == [
        (1, 4, 4, 2, 1, 2, 1.5, 1, 3, 2)
    ]


def test_popular_and_good_sums_duplicate_keys_and_uses_exclusive_thresholds(
    spark, site
):
    lines = delivery(
        video_playback_stats=[
            "videoid,views",
            f"{A},501",
            f"{A.upper()},501",
            f"{A},x",
            f"{B},1000",
            f"{C},1001",
        ],
        video_ratings=[
            "videoid,rating_counter,rating_total",
            f"{A},2,9",
            f"{B},1,5",
            f"{C},1,4",
        ],
    )
    assert collect_sorted_tuples(
        ratings.popular_and_good(spark, site(csv_lines=lines, videos=VIDEOS_2D))
    ) == [(A, None, 1002, 2, 4.5)]


def test_suggest_terms_requires_ten_percent_document_frequency(spark, site):
    videos = table(
        "videoid name tags",
        (A, "Éa-éb éb", None),
        (B, "ÉB rare", ["éa", None]),
        (C, None, ["éb"]),
    )
    videos += [dict(videoid=str(i)) for i in range(17)]
    assert collect_sorted_tuples(search.suggest_terms(spark, site(videos=videos))) == [
        ("é", 1, "éb", 3),
        ("é", 2, "éa", 2),
        ("éa", 1, "éa", 2),
        ("éb", 1, "éb", 3),
    ]


def test_transcript_segments_use_first_document_by_path(spark, site):
    segment = dict(start=1, duration=0.5, text=" a\n")
    segments_by_file = {
        "a": [segment, segment, dict(start="2", duration=1)],
        "b": [segment],
        "_manifest": [segment],
    }
    files = [
        dict(
            file_path=f"staging/{name}.json",
            body=json.dumps(dict(video_id="v", transcript=dict(segments=segments))),
        )
        for name, segments in segments_by_file.items()
    ]
    actual = collect_sorted_tuples(
        staging.transcript_segments(spark, site(staged_files=files))
    )
    assert actual == [
        ("v", 1, 1, 1.5, " a\n"),
        ("v", 2, 1, 1.5, " a\n"),
        ("v", 3, None, None, None),
    ]


def test_tag_changes_are_ordered_by_write_time_then_change_id(spark, site):
    changes = table(
        "change_id videoid write_time change_type tags",
        (1, "v", THIRD, "add_tags", ["a", ""]),
        (3, "v", SECOND, "remove_tags", ["a", "b", "c"]),
        (2, "v", SECOND, "add_tags", ["c"]),
        (4, "v", THIRD, "delete", ["z"]),
        (5, "new", FIRST, "remove_tags", None),
    )
    data_dir = site(
        videos=[dict(videoid="v", tags=["a", "b", "Z", None])],
        video_changes=changes * 2,
    )
    assert collect_sorted_tuples(tags.apply_tag_changes(spark, data_dir)) == [
        ("new", [], 0),
        ("v", ["Z", "a"], 2),
    ]


def test_tag_autocomplete_matches_literal_prefix_and_breaks_ties_by_code_point(
    spark, site
):
    videos = table(
        "videoid tags",
        (A, ["%z", "%z", "%e", "%d", "%c", "%B", "%a"]),
        (B, ["%z", "x"]),
    )
    result_df = tags.tag_autocomplete(spark, site(videos=videos)).filter("prefix = '%'")
    assert collect_sorted_tuples(result_df, "position", "tag") == list(
        enumerate(["%z", "%B", "%a", "%c", "%d"], 1)
    )


def test_validate_vectors_assigns_first_matching_status(spark, site):
    cases = [
        (None, "missing", True, None, None, None),
        ([], "empty", False, 0, None, None),
        ([math.nan], "wrong_dimension", False, 1, None, None),
        ([1, None], "not_finite", False, 2, None, None),
        ([-math.inf, 1], "not_finite", False, 2, None, None),
        ([0, 0], "valid", True, 2, 0, [0, 0]),
        ([-(2.0**126), 0], "valid", True, 2, 2.0**126, [-1, 0]),
        ([0, 2.0**-126], "valid", True, 2, 2.0**-126, [0, 1]),
    ]
    videos = [
        dict(videoid=uid(i), content_features=case[0]) for i, case in enumerate(cases)
    ]
    actual = collect_sorted_tuples(
        vectors.validate_vectors(spark, site(videos=videos), dimension=2)
    )
    assert [row[1:] for row in actual] == [case[1:] for case in cases]


def test_parse_csv_vectors_handles_valid_and_invalid_formats(spark, site):
    cases = {
        '"[ 1 , -2.5e1 ]"': ("valid", [1, -25]),
        "0.5  2": ("valid", [0.5, 2]),
        "Null": ("missing", None),
        "[ ]": ("empty", None),
        "[1 2]": ("malformed", None),
        '"[+1,2]"': ("malformed", None),
        "[NaN]": ("wrong_dimension", None),
        "1e39 1": ("not_finite", None),
    }
    lines = delivery(videos=["content_features", *cases])
    parsed_df = vectors.parse_csv_vectors(spark, site(csv_lines=lines), dimension=2)
    assert [row[2:] for row in collect_sorted_tuples(parsed_df)] == list(cases.values())


def test_nearest_videos_breaks_scaled_vector_ties_by_lowest_id(spark, site):
    result_df = vectors.nearest_videos_per_tag(
        spark, site(videos=VIDEOS_2D[::-1], tag_vectors=TAGS_2D), limit=2, dimension=2
    )
    assert collect_sorted_tuples(result_df) == [
        ("east", 1, C, 1),
        ("east", 2, A, pytest.approx(0.8)),
    ]


def test_hybrid_search_filters_by_views_before_ranking(spark, site):
    lines = delivery(
        video_playback_stats=[
            "videoid,views",
            f"{B},500",
            f"{B},500",
            f"{C},999",
            f"{D},1000",
        ]
    )
    result_df = vectors.hybrid_search(
        spark,
        site(videos=VIDEOS_2D, tag_vectors=TAGS_2D, csv_lines=lines),
        limit=1,
        dimension=2,
    )
    assert collect_sorted_tuples(result_df) == [
        ("east", 1, B, 1000, pytest.approx(0.8))
    ]


def test_similar_tags_are_symmetric_and_above_threshold(spark, site):
    tag_vectors = TAGS_2D + table("tag tag_vector", ("near", [4, 3]), ("north", [0, 1]))
    actual = collect_sorted_tuples(
        vectors.similar_tags(spark, site(tag_vectors=tag_vectors), dimension=2)
    )
    assert actual == [
        ("east", 1, "near", pytest.approx(0.8)),
        ("near", 1, "east", pytest.approx(0.8)),
    ]
