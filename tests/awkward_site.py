"""A small site dataset made up mostly of edge cases.

All data is synthetic, including the addresses, passwords, card numbers and the deliberately malformed CSV
and JSON. IDs and timestamps are sampled from small pools so that ties and duplicates are common.
"""

from __future__ import annotations

import json
import random
from datetime import timedelta

from tests.support import parse_utc, make_time_uuid, uid

NAN, INFINITY = float("nan"), float("inf")

USERS = [uid(index) for index in range(14)]
VIDEOS = [uid(100 + index) for index in range(44)]
EMAILS = [
    "a@b.example",
    "A@B.EXAMPLE",
    " a@b.example",
    "@x",
    "x@y@z",
    "no-at",
    "é",
    "ab",
    "",
    "🎬@ü.example",
]
TEXTS = [
    None,
    "",
    " ",
    "\N{NO-BREAK SPACE}\N{EM SPACE}",
    "null",
    "Database TUTORIAL: how to",
    "stalker demo, Getting Started",
    'say "hi"\tthen\r\n  leave\\',
    "Café cafe\N{COMBINING ACUTE ACCENT} CAFÉ 動画 🎬 snake_case",
    "?!",
    "x" * 250 + " database keynote",
    "long text " * 300,
]
TAGS = [
    None,
    "",
    " ",
    "tutorial",
    "Tutorial",
    " tutorial",
    "database",
    "programming",
    "a,b",
    "50%_x",
    "Éa",
    "🎬",
]
TIMES = [
    parse_utc(text)
    for text in (
        "1969-12-31T23:59:59.999999",
        "2023-06-01",
        "2023-06-10",
        "2023-06-10T23:59:59.999999",
        "2023-06-11",
        "2024-03-10T02:30",
        "2024-07-05",
        "2024-12-01",
        "2024-12-02",
        "2024-12-25",
        "2024-12-25T00:00:00.000001",
        "2025-01-01",
        "2025-01-03T12:00",
    )
]
TIME_TEXTS = [
    *[
        "2024-05-01T08:00:00Z",
        "2024-05-01T10:00:00+02:00",
        "2024-02-29T23:59:59.123456-05:30",
    ]
    * 3,
    *[
        "2023-02-29T00:00:00Z",
        "2024-05-01T24:00:00Z",
        "2024-05-01 08:00:00",
        "2024-05-01T08:00:00Z ",
        "soon",
    ],
]
COMMENT_IDS = [
    make_time_uuid(TIMES[index % len(TIMES)], index) for index in range(50)
] + [uid(7), "x", ""]

CSV_HEADERS = {
    "users": "userid,created_date,email,firstname,lastname,account_status,last_login_date",
    "user_credentials": "email,password,userid,account_locked",
    "payment_info": "userid,payment_id,card_number,card_expiry,billing_address",
    "user_preferences": "userid,preference_vector,tag_preferences,category_preferences,last_updated",
    "videos": "videoid,added_date,description,location_type,name,tags,content_features,userid,category",
    "tags": "tag,related_tags,category",
    "latest_videos": "day,added_date,videoid,name,userid",
    "old_latest_videos": "yyyymmdd,added_date,videoid,name,userid",
    "comments": "videoid,commentid,comment,userid,sentiment_score",
    "comments_by_user": "userid,commentid,videoid,comment,sentiment_score",
    "old_comments_by_video": "videoid,commentid,userid,comment",
    "video_ratings_by_user": "videoid,userid,rating,rating_date",
    "video_playback_stats": "videoid,views,total_play_time,complete_views,unique_viewers",
    "video_ratings": "videoid,rating_counter,rating_total",
    "tag_counts": "tag,count",
}
_VECTOR_PREFIX = ", ".join(["0.5"] * 15)
_INTEGERS = [
    *["0", "1", "-3", "007", "999", "1000", "4000"] * 3,
    "2147483648",
    "9" * 20,
    "+1",
    "1.0",
    " 1",
    "٣",
]
_SETS = [
    '{"b","a","b"}',
    '["tutorial", "x,y", "\\u00e9"]',
    "{}",
    "[]",
    '{"a"]',
    '["a", null]',
    "[1]",
    "a;b",
]
_MAPS = [
    '{"a": 1, "b": -2.5e1}',
    '{"a": 1, "\\u0061": 3}',
    "{}",
    '{"a": "1"}',
    '{"a": null}',
    '{"a": 1} x',
    "[]",
]
_VECTORS = [
    *[
        f"[{_VECTOR_PREFIX}, {last}]"
        for last in (
            "1",
            "-2E-3",
            "1e39",
            "NaN",
            "-Infinity",
            "01",
            ".5",
            "1f",
            "",
            '"1"',
        )
    ],
    *[
        f"[{_VECTOR_PREFIX}]",
        " 1  2 " * 8,
        f"{_VECTOR_PREFIX}, 1",
        "[]",
        "[ ]",
        "  ",
        "[1 2]",
    ],
]
_CELLS = {
    "userid": [*USERS, USERS[0].upper(), USERS[1][:-1]],
    "videoid": [*VIDEOS[:9], VIDEOS[-1], VIDEOS[0].upper(), "video"],
    "commentid": [*COMMENT_IDS[:20], COMMENT_IDS[0].upper(), "x"],
    "payment_id": [uid(1), uid(2), uid(2).upper(), "1"],
    "email": EMAILS + ["new@b.example"],
    "tag": TAGS[1:],
    "account_locked": ["true", "YES", "1", "no", " true"],
    "card_number": ["0000 1111 2222 3333"],
    "card_expiry": ["2029-02-01", "2029-02-30", "2029-2-1"],
    "yyyymmdd": [
        "20240229",
        "20240501",
        "20240501",
        "20230229",
        "2024051",
        "202405011",
    ],
    "sentiment_score": ["0.5", "0.50"],
    "rating_counter": ["0", "1", "2", "-1", "x"],
    **dict.fromkeys(["tags", "related_tags"], _SETS),
    **dict.fromkeys(["tag_preferences", "category_preferences"], _MAPS),
    **dict.fromkeys(["content_features", "preference_vector"], _VECTORS),
    **dict.fromkeys(
        ["created_date", "last_login_date", "added_date", "rating_date"], TIME_TEXTS
    ),
    **dict.fromkeys(
        [
            "location_type",
            "rating",
            "rating_total",
            "count",
            "views",
            "total_play_time",
        ],
        _INTEGERS,
    ),
    **dict.fromkeys(["complete_views", "unique_viewers"], ["1"]),
}


def tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def sample_list(values, max_size):
        return choice([None, *[rng.choices(values, k=rng.randint(0, max_size))] * 5])

    def sample_fields(**candidates):
        return {name: choice(values) for name, values in candidates.items()}

    def with_duplicates(rows):
        duplicated_rows = (
            rows + rng.choices(rows, k=len(rows) // 4) + rows[:1] * (len(rows) // 2)
        )
        return rng.sample(duplicated_rows, len(duplicated_rows))

    def make_vector():
        valid_vector = [
            rng.gauss(1 if position % 3 else 0, 0.4) for position in range(384)
        ]
        edge_cases = [
            None,
            [],
            valid_vector[:5],
            [0.0] * 384,
            [1.0] * 384,
            [2.0] * 384,
            [1e-30] * 384,
        ]
        return choice(
            [valid_vector] * 18
            + edge_cases
            + [
                [invalid_value, *valid_vector[1:]]
                for invalid_value in (None, NAN, INFINITY, -INFINITY)
            ]
        )

    def make_event(index):
        event_time = parse_utc("2024-12-01T20:00") + timedelta(
            minutes=30 * rng.randrange(40)
        )
        delay = timedelta(
            hours=choice([0, 0, 1, 2, -2, 30]), microseconds=choice([0, 0, 1, -1])
        )
        activity_types = ["view"] * 6 + [
            "like",
            "rate",
            "comment",
            "share",
            "login_failed",
            "VIEW",
        ]
        details = sample_fields(
            watch_seconds=[None, -1, 5, 2**31 - 1],
            completed=[None, True, False],
            activity_type=activity_types,
        )
        foreign_keys = sample_fields(
            userid=[None, *USERS], videoid=[None, *VIDEOS[:6], VIDEOS[-1]]
        )
        timestamps = dict(activity_timestamp=event_time, received_at=event_time + delay)
        return dict(activity_id=uid(index)) | timestamps | details | foreign_keys

    def make_segments():
        return sample_list(
            [
                None,
                *[
                    sample_fields(
                        start=[None, 0, 1.5], duration=[None, 2.25], text=TEXTS
                    )
                    for _ in range(4)
                ],
            ],
            4,
        )

    def make_caption_tracks():
        candidates = dict(
            language_code=[None, "en", "en", "EN", "de"],
            is_generated=[None, True, False],
        )
        return sample_list(
            [
                None,
                *[
                    sample_fields(**candidates) | dict(segments=make_segments())
                    for _ in range(4)
                ],
            ],
            4,
        )

    def to_fuzzed_json(fields):
        retained_fields = {
            name: value for name, value in fields.items() if rng.random() < 0.92
        }
        valid_json = json.dumps(
            retained_fields,
            indent=choice([None, 2]),
            ensure_ascii=choice([True, False]),
        )
        return choice(
            [valid_json] * 20
            + [
                f" {valid_json}\n",
                None,
                "",
                valid_json[:-1],
                f"[{valid_json}]",
                valid_json + " x",
                valid_json * 2,
                "7",
            ]
        )

    def make_document():
        wrong_type_values = [7, True, ["x"], {"a": "b"}]
        transcript = sample_fields(
            available=[True, True, True, False, "true", None],
            is_generated=[True, False, None, 1],
            text=[*TEXTS, 5, "word\N{NO-BREAK SPACE}" * 6000, "word\n" * 6001],
            segments=[
                make_segments(),
                make_segments(),
                [1, {"start": "1", "duration": 2, "text": 3}],
                "none",
                {},
            ],
            error_type=[None, "ip_blocked", "disabled"],
        )
        text_fields = dict.fromkeys(
            ["title", "description", "enhanced_description", "thumbnail"],
            TEXTS * 2 + wrong_type_values,
        )
        return to_fuzzed_json(
            sample_fields(
                video_id=external_ids + wrong_type_values,
                transcript=[transcript] * 8 + [None, "none", [transcript]],
                published_at=[*TIME_TEXTS, "", 2024],
                tags=[sample_list(TAGS, 5), sample_list(TAGS, 5), "a", [1, "a"]],
                url=["https://tube.example/watch?v=a&b=watch?v=c", None],
                **text_fields,
            )
        )

    def make_csv_line(file_name):
        columns = CSV_HEADERS[file_name].split(",")
        if file_name != "tags":
            columns = choice(
                [
                    columns,
                    columns,
                    columns,
                    columns[:-2] or columns,
                    [columns[0], *columns[:0:-1], "note"],
                ]
            )
        single_line_texts = [text for text in TEXTS[1:] if "\n" not in text]
        cells = [
            choice([choice(_CELLS.get(column, single_line_texts))] * 12 + ["", "NuLL"])
            for column in columns
        ]
        quoted_cells = ['"' + text.replace('"', '""') + '"' for text in cells]
        line = ",".join(
            quoted if set(text) & set('",') else text
            for text, quoted in zip(cells, quoted_cells)
        )
        malformed_lines = [
            line[: len(line) // 2],
            "",
            line + ",",
            line + 'x"',
            " " + ",".join(quoted_cells),
        ]
        variants = (
            [line] * 15
            + [",".join(quoted_cells)] * 5
            + [",".join(cells)] * (15 if file_name == "tags" else 1)
            + malformed_lines
        )
        return dict(
            file_name=file_name, header_line=",".join(columns), line=choice(variants)
        )

    def make_payload():
        return to_fuzzed_json(
            {
                name: choice([*TEXTS, 5])
                for name in rng.sample(["name", "description", "category", "x"], 2)
            }
        )

    external_ids = [
        None,
        "",
        "_a",
        "-b",
        "A",
        "a",
        *[f"id{index}" for index in range(30)],
    ]
    dates = [None, *TIMES]
    user_ids = [None, *USERS]
    categories = [None, "", "Education", "education"]
    locations = [
        None,
        "https://tube.example/embed/a",
        "x/embed/id1/embed/id2",
        "id3",
        "/embed/",
    ]
    suffixes = [".json", ".json", " (copy).json", ".json.tmp"]
    paths = {
        f"{choice(['staging', 'enhanced'])}/{choice(external_ids)}{choice(suffixes)}"
        for _ in range(110)
    }
    paths |= {
        "staging/_manifest.json",
        "enhanced/_manifest.json",
        "staging/old/_manifest.json",
        "other/a.json",
    }
    change_types = [
        "insert",
        "update",
        "update",
        "delete",
        "add_tags",
        "remove_tags",
        "DELETE",
    ]
    return {
        "user_profiles": [
            sample_fields(
                userid=[userid],
                created_date=dates,
                email=[None, *EMAILS],
                firstname=TEXTS,
                lastname=TEXTS,
            )
            | sample_fields(
                account_status=[None, "Active", "active", "active", "active"]
            )
            | sample_fields(reputation=[None, -3, 0, 5, 2**31 - 1])
            for userid in USERS[:-2]
        ],
        "user_credentials": [
            sample_fields(
                email=[email],
                password=TEXTS,
                userid=user_ids,
                account_locked=[None, True, False],
            )
            for email in EMAILS[:-2]
        ],
        "videos": [
            dict(
                videoid=videoid,
                tags=sample_list(TAGS, 7),
                content_features=make_vector(),
            )
            | sample_fields(
                added_date=dates,
                name=TEXTS,
                description=TEXTS,
                userid=user_ids,
                location=locations,
                category=categories,
            )
            | sample_fields(
                content_rating=[None, "G"],
                language=[None, "English"],
                location_type=[None, 0, 1],
            )
            | sample_fields(ttl_policy=[None, "premium", "test", "none", "TEST"])
            for videoid in VIDEOS[:-2]
        ],
        "tag_vectors": [
            dict(tag=tag, tag_vector=make_vector())
            for tag in [*TAGS[1:], "distributed database tutorial"]
        ],
        "video_comments": with_duplicates(
            [
                sample_fields(
                    commentid=[commentid],
                    videoid=[*VIDEOS[:4], VIDEOS[-1]],
                    userid=user_ids,
                    comment=TEXTS,
                )
                | sample_fields(
                    sentiment_score=[None, NAN, -1.0, 0.0, 0.125, 0.25, 1.0, 1.5]
                )
                for commentid in COMMENT_IDS
            ]
        ),
        "user_ratings": with_duplicates(
            [
                sample_fields(
                    videoid=VIDEOS,
                    userid=USERS,
                    rating=[None, 0, 1, 2, 3, 4, 4, 5, 5, 6],
                    rating_date=dates,
                )
                for _ in range(350)
            ]
        ),
        "user_activity": with_duplicates([make_event(index) for index in range(300)]),
        "video_changes": with_duplicates(
            [
                dict(change_id=index, payload=make_payload(), tags=sample_list(TAGS, 4))
                | sample_fields(
                    videoid=VIDEOS[:14] + VIDEOS[-2:],
                    write_time=TIMES,
                    change_type=change_types,
                )
                | sample_fields(ttl_seconds=[None, 0, -1, 604800])
                for index in range(120)
            ]
        ),
        "content_moderation": with_duplicates(
            [
                sample_fields(
                    contentid=[*VIDEOS[:4], *COMMENT_IDS[:6], "é"],
                    flagid=[None, "", uid(1)],
                    review_date=dates,
                )
                | sample_fields(
                    content_type=[None, "video", "comment", "Video"],
                    flagged_reason=TEXTS,
                    reviewer=user_ids,
                )
                | sample_fields(
                    status=[
                        None,
                        "pending",
                        "pending",
                        "pending",
                        "approved",
                        "rejected",
                        "Approved",
                    ]
                )
                for _ in range(120)
            ]
        ),
        "source_listings": [
            dict(listing_id=index, caption_tracks=make_caption_tracks())
            | sample_fields(
                video_id=external_ids,
                source_kind=["channel", "channel", "search"],
                sourceid=["one", "two"],
            )
            | sample_fields(title=TEXTS + ["DataBase"] * 9, description=TEXTS)
            | sample_fields(channel_title=TEXTS, published_at=[None, *TIME_TEXTS])
            | sample_fields(
                thumbnails=[
                    None,
                    sample_fields(maxres=[None, ""], high=["", "h"], basic=[None, "b"]),
                ]
            )
            | sample_fields(caption_error=[None, None, None, None, "", "disabled"])
            for index in range(90)
        ],
        "staged_files": [
            dict(file_path=path, body=make_document()) for path in sorted(paths)
        ],
        "csv_lines": [
            dict(line_id=index) | make_csv_line(choice(list(CSV_HEADERS)))
            for index in range(800)
        ],
    }
