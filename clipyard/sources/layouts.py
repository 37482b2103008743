"""Schema definitions for the tables that installations exchange as CSV."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.functions.collections import sorted_distinct, parse_set, parse_weights
from clipyard.functions.identifiers import parse_uuid
from clipyard.functions.numbers import parse_integer
from clipyard.functions.text import single_line
from clipyard.functions.times import (
    format_time,
    parse_compact_date,
    parse_date,
    parse_time,
)
from clipyard.functions.vectors import SOURCE_DIMENSION, parse_json_vector


def _cast_to_string(value: Column) -> Column:
    return value.cast("string")


@dataclass(frozen=True, eq=False)
class CellType:
    """The parser and serializer for a CSV column type. Unparseable text becomes null."""

    parse: Callable[[Column], Column] = _cast_to_string
    render: Callable[[Column], Column] = _cast_to_string


def vector_cell_type(dimension: int) -> CellType:
    """Return the cell type for vectors of the given dimension, formatted like `[0.5, 1.0]`."""
    return CellType(partial(parse_json_vector, dimension=dimension))


TEXT = CellType(render=single_line)
# Malformed IDs are written as is, except that line breaks become spaces to keep the record on one line.
UUID = CellType(parse_uuid, lambda value: F.translate(value, "\r\n", "  "))
TIME = CellType(parse_time, format_time)
DATE = CellType(parse_date)
COMPACT_DATE = CellType(parse_compact_date)
INT = CellType(partial(parse_integer, data_type="int"))
COUNTER = CellType(parse_integer)
FLOAT = CellType(lambda text: text.try_cast("float"))
BOOLEAN = CellType(lambda text: F.lower(text).isin("true", "1", "yes"))
SET = CellType(parse_set, lambda items: F.to_json(sorted_distinct(items)))
WEIGHTS = CellType(parse_weights, F.to_json)
VECTOR = vector_cell_type(SOURCE_DIMENSION)


@dataclass(frozen=True)
class TableLayout:
    """A table's name (also used as its file name), primary key and ordered columns."""

    name: str
    key: tuple[str, ...]
    columns: Mapping[str, CellType]

    @property
    def counters(self) -> list[str]:
        """Names of the counter columns, whose values are summed across records rather than overwritten."""
        return [
            name for name, cell_type in self.columns.items() if cell_type is COUNTER
        ]

    @property
    def vectors(self) -> list[str]:
        """Names of the vector columns, whose dimension depends on the installation."""
        return [name for name, cell_type in self.columns.items() if cell_type is VECTOR]

    def with_dimension(self, dimension: int) -> TableLayout:
        """Return a copy of the layout whose vector columns have the given dimension."""
        return replace(
            self,
            columns={
                **self.columns,
                **dict.fromkeys(self.vectors, vector_cell_type(dimension)),
            },
        )

    def rendered(self, df: DataFrame) -> DataFrame:
        """Select the layout's columns and serialize them for the CSV writer. Raise ValueError if any are missing."""
        if missing_cols := [name for name in self.columns if name not in df.columns]:
            raise ValueError(f"rows for {self.name} lack {', '.join(missing_cols)}")
        return df.select(
            [
                cell_type.render(F.col(name)).alias(name)
                for name, cell_type in self.columns.items()
            ]
        )


USERS = TableLayout(
    "users",
    ("userid",),
    dict(
        userid=UUID,
        created_date=TIME,
        email=TEXT,
        firstname=TEXT,
        lastname=TEXT,
        account_status=TEXT,
        last_login_date=TIME,
    ),
)
CREDENTIALS = TableLayout(
    "user_credentials",
    ("email",),
    dict(email=TEXT, password=TEXT, userid=UUID, account_locked=BOOLEAN),
)
PAYMENT_INFO = TableLayout(
    "payment_info",
    ("userid", "payment_id"),
    dict(
        userid=UUID,
        payment_id=UUID,
        card_number=TEXT,
        card_expiry=DATE,
        billing_address=TEXT,
    ),
)
PREFERENCES = TableLayout(
    "user_preferences",
    ("userid",),
    dict(
        userid=UUID,
        preference_vector=VECTOR,
        tag_preferences=WEIGHTS,
        category_preferences=WEIGHTS,
        last_updated=TIME,
    ),
)
VIDEOS = TableLayout(
    "videos",
    ("videoid",),
    dict(
        videoid=UUID,
        added_date=TIME,
        description=TEXT,
        location=TEXT,
        location_type=INT,
        name=TEXT,
        preview_image_location=TEXT,
        tags=SET,
        content_features=VECTOR,
        userid=UUID,
        content_rating=TEXT,
        category=TEXT,
        language=TEXT,
    ),
)
LATEST_VIDEOS = TableLayout(
    "latest_videos",
    ("day", "added_date", "videoid"),
    dict(
        day=DATE,
        added_date=TIME,
        videoid=UUID,
        name=TEXT,
        preview_image_location=TEXT,
        userid=UUID,
        content_rating=TEXT,
        category=TEXT,
    ),
)
OLD_LATEST_VIDEOS = TableLayout(
    "old_latest_videos",
    ("yyyymmdd", "added_date", "videoid"),
    dict(
        yyyymmdd=COMPACT_DATE,
        added_date=TIME,
        videoid=UUID,
        name=TEXT,
        preview_image_location=TEXT,
        userid=UUID,
    ),
)
TAGS = TableLayout(
    "tags", ("tag",), dict(tag=TEXT, tag_vector=VECTOR, related_tags=SET, category=TEXT)
)
TAG_COUNTS = TableLayout("tag_counts", ("tag",), dict(tag=TEXT, count=COUNTER))
COMMENTS = TableLayout(
    "comments",
    ("videoid", "commentid"),
    dict(
        videoid=UUID, commentid=UUID, comment=TEXT, userid=UUID, sentiment_score=FLOAT
    ),
)
COMMENTS_BY_USER = TableLayout(
    "comments_by_user",
    ("userid", "commentid"),
    dict(
        userid=UUID, commentid=UUID, videoid=UUID, comment=TEXT, sentiment_score=FLOAT
    ),
)
OLD_COMMENTS = TableLayout(
    "old_comments_by_video",
    ("videoid", "commentid"),
    dict(videoid=UUID, commentid=UUID, userid=UUID, comment=TEXT),
)
RATINGS_BY_USER = TableLayout(
    "video_ratings_by_user",
    ("videoid", "userid"),
    dict(videoid=UUID, userid=UUID, rating=INT, rating_date=TIME),
)
RATING_COUNTERS = TableLayout(
    "video_ratings",
    ("videoid",),
    dict(videoid=UUID, rating_counter=COUNTER, rating_total=COUNTER),
)
PLAYBACK_COUNTERS = TableLayout(
    "video_playback_stats",
    ("videoid",),
    dict(
        videoid=UUID,
        views=COUNTER,
        total_play_time=COUNTER,
        complete_views=COUNTER,
        unique_viewers=COUNTER,
    ),
)

# Published tables grouped in dependency order: each table references only tables at lower levels.
LOAD_LEVELS = {
    1: (USERS, TAGS),
    2: (CREDENTIALS, PREFERENCES, VIDEOS),
    3: (LATEST_VIDEOS, PLAYBACK_COUNTERS, RATING_COUNTERS),
    4: (COMMENTS, COMMENTS_BY_USER, RATINGS_BY_USER),
    5: (TAG_COUNTS,),
}
PUBLISHED_LAYOUTS = {
    layout.name: layout for level in LOAD_LEVELS.values() for layout in level
}
