"""Test column expressions on hand-picked values, and against Python's own parsers on generated values."""

from __future__ import annotations

import hashlib
import json
import math
import uuid
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clipyard.functions import (
    collections,
    identifiers,
    labels,
    masks,
    numbers,
    scores,
    text,
    times,
    vectors,
)
from clipyard.functions.json_text import is_json_object
from clipyard.sources.delivery import split_lines
from tests.support import (
    parse_utc,
    collect_dicts,
    make_time_uuid,
    collect_sorted_tuples,
    uid,
)

# Each example is a whole list of values and costs one Spark job.
HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, function, values, schema="value string") -> list:
    df = spark.createDataFrame(
        [value if isinstance(value, tuple) else (value,) for value in values], schema
    )
    return [
        row["result"]
        for row in collect_dicts(
            df.select(function(*map(F.col, df.columns)).alias("result"))
        )
    ]


def check(spark, function, cases: dict, schema="value string") -> None:
    assert dict(zip(cases, evaluate(spark, function, cases, schema))) == cases


def test_parse_time_requires_valid_timestamp_with_offset(spark):
    invalid = [
        "2023-02-29T00:00:00Z",
        "2024-05-01T08:00:00",
        "2024-05-01",
        "2024-05-01T08:00:00Z\n",
        "0000-01-01T00:00:00Z",
        "",
        None,
    ]
    valid = {
        "2024-05-01T08:00:00.1234569Z": parse_utc("2024-05-01T08:00:00.123456"),
        "2024-05-01T08:00:00-05:30": parse_utc("2024-05-01T13:30"),
        "2024-05-01T23:00:00+23:00": parse_utc("2024-05-01"),
    }
    check(spark, times.parse_time, valid | dict.fromkeys(invalid))


def test_time_truncation_and_formatting_use_utc(spark):
    sunday = parse_utc("2024-03-10T02:30:00.999999")
    before_1970 = parse_utc("1969-12-31T23:59:59")
    schema = "value timestamp"
    check(
        spark,
        times.utc_day,
        {sunday: date(2024, 3, 10), before_1970: date(1969, 12, 31)},
        schema,
    )
    check(spark, times.utc_hour, {sunday: 2, before_1970: 23}, schema)
    check(
        spark,
        lambda timestamp: times.period_start(timestamp, times.WEEK),
        {sunday: parse_utc("2024-03-04")},
        schema,
    )
    check(
        spark,
        times.format_time,
        {sunday: "2024-03-10T02:30:00.999Z", None: None},
        schema,
    )


def test_parse_integer_requires_plain_digits_within_64_bits(spark):
    invalid = ["+1", " 1", "1.0", "1e3", "1\n", "-", str(2**63)]
    check(
        spark,
        numbers.parse_integer,
        {"-007": -7, str(-(2**63)): -(2**63)} | dict.fromkeys(invalid),
    )


def test_counter_sum_handles_intermediate_overflow(spark):
    df = spark.createDataFrame(
        [(2**63 - 1,), (5,), (None,), (-10,)], "value bigint"
    ).coalesce(1)
    assert df.agg(numbers.counter_sum(F.col("value"))).first()[0] == 2**63 - 6


def test_average_rating_and_popularity(spark):
    schema = "counter bigint, total bigint"
    check(
        spark,
        scores.average_rating,
        {(5, 23): 4.6, (4, 13): 3.3, (20, 87): 4.4, (0, 0): 0, (None, 1): 0},
        schema,
    )
    cases = {(320, 12, 58): pytest.approx(12.108, abs=1e-3), (0, 1, 5): 0, (9, 0, 0): 0}
    check(spark, scores.popularity, cases, f"views bigint, {schema}")


def test_timeuuid_timestamp_extraction_and_bounds(spark):
    timestamp = parse_utc("2024-05-01T08:00:00.000001")
    cases = {
        make_time_uuid(timestamp, 9): timestamp,
        make_time_uuid(timestamp).upper(): timestamp,
        uid(1): None,
        "z" * 14 + "1": None,
    }
    check(spark, identifiers.timeuuid_time, cases)
    min_uuid, max_uuid = (
        uuid.UUID(*evaluate(spark, bound_fn, [timestamp], "value timestamp"))
        for bound_fn in (identifiers.min_timeuuid, identifiers.max_timeuuid)
    )
    assert (min_uuid.version, min_uuid.time, max_uuid.time) == (
        1,
        uuid.UUID(make_time_uuid(timestamp)).time,
        min_uuid.time + 9,
    )


def test_name_based_uuids(spark):
    names = ["", "é", *map(str, range(40))]
    check(
        spark,
        identifiers.name_uuid,
        {
            name: str(uuid.UUID(bytes=hashlib.md5(name.encode()).digest(), version=3))
            for name in names
        },
    )


def test_masks(spark):
    # Synthetic email addresses.
    check(
        spark,
        masks.partial_mask(1, 1),
        {"a🎬é@b": "a***b", "ab": "ab", "": "", None: None},
    )
    check(spark, masks.partial_mask(0, 4, "#"), {"12345678": "####5678"})
    check(
        spark,
        masks.redact_domain,
        {"a@b@c": "a@redacted.com", "@b@c": "@b@c", "ab": "ab", None: None},
    )
    check(spark, masks.constant_mask("x"), {"": "x", None: None})


def test_search_terms_normalize_case_accents_and_punctuation(spark):
    cases = {
        "Café CAFE\N{COMBINING ACUTE ACCENT} snake_case c++ 3D": [
            "cafe",
            "cafe",
            "snake",
            "case",
            "c",
            "3d",
        ],
        "İstanbul 動画🎬Йод": ["istanbul", "動画", "иод"],
        "?!": [],
        None: None,
    }
    check(spark, text.search_terms, cases)


def test_truncate_words_normalizes_whitespace_only_when_truncating(spark):
    cases = {" a  b ": " a  b ", "a\N{NO-BREAK SPACE}b\n\nc": "a b[cut]", None: None}
    check(spark, lambda value: text.truncate_words(value, 2, "[cut]"), cases)


def test_keywords_match_substrings_by_default(spark):
    title = "Stalker: Getting Started with NoSQL"
    check(
        spark,
        labels.keyword_tags,
        {title: ["getting_started", "nosql", "talk"], "": ["database"]},
    )
    check(
        spark,
        lambda value: labels.keyword_tags(value, whole_words=True),
        {title: ["getting_started", "nosql"]},
    )
    check(
        spark,
        labels.video_category,
        {"Keynote demo GUIDE": "Tutorial", "A talk": "Conference", "": "Education"},
    )


@pytest.mark.parametrize("dimension", [8, 384, 768, 1024])
def test_classify_vector_returns_validation_status(spark, dimension):
    def make_vector(first_value):
        return [first_value] + [0.0] * (dimension - 1)

    valid = [make_vector(value) for value in (0.0, -1.0, 1e-38, 1e38)]
    non_finite = [make_vector(value) for value in (None, math.nan, math.inf, -math.inf)]
    values = [*valid, *non_finite, None, [], [1.0] * 5, [math.nan] * (dimension + 1)]
    statuses = evaluate(
        spark,
        lambda vector: vectors.classify_vector(vector, dimension),
        values,
        "value array<float>",
    )
    assert (
        statuses
        == ["valid"] * 4
        + ["not_finite"] * 4
        + ["missing", "empty"]
        + ["wrong_dimension"] * 2
    )


def test_parse_vector_formats(spark):
    valid = dict.fromkeys(
        ["[1,-0.5]", "[ 1.0 , -5e-1 ]", "1 -0.5", " 1E0   -0.5 "], [1.0, -0.5]
    )
    invalid = dict.fromkeys(["[1 2]", "1, 2", "[1,]", "[.5]", "[0x1]", "[1", '["1"]'])
    check(
        spark, vectors.parse_vector, valid | invalid | {"[]": [], "[1e39]": [math.inf]}
    )


def test_vector_similarity_metrics(spark):
    pairs = [([3.0, 4.0], [3.0, 0.0]), ([0.0, 0.0], [0.0, 2.0])]
    schema = "a array<float>, b array<float>"
    assert evaluate(spark, vectors.dot_product, pairs, schema) == [9, 0]
    assert evaluate(spark, vectors.cosine, pairs, schema) == [0.6, None]
    assert evaluate(spark, vectors.euclidean_distance, pairs, schema) == [4, 2]


def test_is_json_object_requires_single_well_formed_object(spark):
    # Deliberately malformed JSON.
    invalid = [
        "{} x",
        "{}{}",
        "{},{}",
        '{},{"end of text":0}] x',
        "[{}]",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":{"b":tru}}',
    ]
    invalid += ['{"a":"\\z"}', '{"a":"\n"}', '{"a":1,}', "{", "null", "", None]
    check(
        spark,
        is_json_object,
        dict.fromkeys([" {}\n", '{"a":1,"a":[]}'], True)
        | dict.fromkeys(invalid, False),
    )


def test_long_csv_fields_do_not_overflow_stack(spark):
    items = [f'a "quoted" \\ item {i}' for i in range(30_000)]
    line = '"' + json.dumps(items).replace('"', '""') + '",' + " 0.5" * 30_000
    sizes_df = split_lines(
        spark.createDataFrame([("a,b", line)], "header_line string, line string")
    ).select(
        F.size(collections.parse_set(F.col("cells")[0])).alias("items"),
        F.size(vectors.parse_vector(F.col("cells")[1])).alias("values"),
    )
    assert collect_sorted_tuples(sizes_df) == [(30_000, 30_000)]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.text('a,"\\ \r\n{}é'), min_size=3, max_size=3),
        min_size=40,
        max_size=40,
    )
)
def test_csv_fields_round_trip_through_quoting_and_splitting(spark, records):
    def quote_field(field):
        return (
            '"' + field.replace('"', '""') + '"'
            if set(field) & set(',"\r\n')
            else field
        )

    lines_df = spark.createDataFrame(
        [("a,b,c", ",".join(map(quote_field, fields))) for fields in records],
        "header_line string, line string",
    )
    assert [row["cells"] for row in collect_dicts(split_lines(lines_df))] == records


@HYPOTHESIS_SETTINGS
@given(st.lists(st.lists(st.text(max_size=6), max_size=4), min_size=40, max_size=40))
def test_parse_set_accepts_brackets_and_braces(spark, sets):
    arrays = [json.dumps(items) for items in sets]
    literals = arrays + ["{" + array[1:-1] + "}" for array in arrays]
    assert (
        evaluate(spark, collections.parse_set, literals)
        == [sorted(set(items)) for items in sets] * 2
    )
