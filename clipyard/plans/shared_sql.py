"""DuckDB SQL expressions and CTEs shared by the reference queries."""

_UUID = "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
_DATE = r"\d{4}-\d\d-\d\d"
_TIME = (
    _DATE + r"T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)"
)

AS_OF = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
JSON_NUMBER = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
WHITE_SPACE = r"\t-\r\x{85}\pZ"


def uuid(expr: str) -> str:
    """Return SQL that normalizes a UUID string to lowercase, or yields null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '{_UUID}') THEN lower({expr}) END"


def time(expr: str) -> str:
    """Return SQL that parses an RFC 3339 timestamp, or yields null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '{_TIME}') THEN TRY_CAST({expr} AS TIMESTAMPTZ) END"


def date(expr: str) -> str:
    """Return SQL that parses a yyyy-mm-dd date, or yields null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '{_DATE}') THEN TRY_CAST({expr} AS DATE) END"


def integer(expr: str, sql_type: str = "BIGINT") -> str:
    """Return SQL that parses an integer, or yields null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN TRY_CAST({expr} AS {sql_type}) END"


def string_set(expr: str) -> str:
    """Return SQL that parses a JSON string array, in brackets or braces, into a sorted set, or null if invalid."""
    array = f"TRY_CAST(CASE WHEN {expr} LIKE '{{%}}' THEN '[' || {expr}[2:-2] || ']' ELSE {expr} END AS JSON)"
    return f"""CASE WHEN json_type({array}) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type({array}, '$[*]'))
               THEN list_sort(list_distinct(json_extract_string({array}, '$[*]'))) END"""


def json_text(document: str, path: str) -> str:
    """Return SQL that extracts the string at a JSON path, or yields null for any other type."""
    json_args = f"{document}, '$.{path}'"
    return f"CASE WHEN json_type({json_args}) = 'VARCHAR' THEN json_extract_string({json_args}) END"


def json_true(document: str, path: str) -> str:
    """Return SQL that checks whether the value at a JSON path is `true`."""
    return f"coalesce(json_extract({document}, '$.{path}')::VARCHAR = 'true', false)"


def utc_day(timestamp: str) -> str:
    """Return SQL that converts a timestamp to its UTC date."""
    return f"timezone('UTC', {timestamp})::DATE"


def finite(vector: str, dimension: int = 384) -> str:
    """Return SQL that checks whether a vector has exactly `dimension` values, all finite."""
    return f"(len({vector}) = {dimension} AND len(list_filter({vector}, lambda x: isfinite(x))) = {dimension})"


RECORDS = r"""
    records AS (
        SELECT *, map(header, [CASE WHEN lower(c) NOT IN ('', 'null') THEN c END FOR c IN cells]) AS cell
        FROM (
            SELECT line_id, file_name, string_split(header_line, ',') AS header,
                   [CASE WHEN c LIKE '"%' THEN replace(c[2:-2], '""', '"') ELSE c END
                    FOR c IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1)] AS cells
            FROM csv_lines
            WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r\n]*),)+')
        )
        WHERE len(cells) = len(header)
    )"""

DELIVERED_VIEWS = f"""
    delivered_views AS (
        SELECT lower(cell['videoid']) AS videoid, sum({integer("cell['views']")})::BIGINT AS views
        FROM records WHERE file_name = 'video_playback_stats' GROUP BY 1
    )"""

CURRENT_RATINGS = """
    current_ratings AS (
        SELECT * FROM user_ratings WHERE rating BETWEEN 1 AND 5
        QUALIFY row_number() OVER (
            PARTITION BY userid, videoid ORDER BY rating_date DESC NULLS LAST, rating DESC) = 1
    )"""

VIDEO_TAGS = """
    video_tags AS (
        SELECT DISTINCT videoid, tag FROM (SELECT videoid, unnest(tags) AS tag FROM videos) WHERE tag <> ''
    )"""

ACTIVITY = "activity AS (SELECT DISTINCT * FROM user_activity)"

COMMENTS = f"""
    comments AS (
        SELECT DISTINCT *,
               CASE WHEN {uuid("commentid")} IS NOT NULL AND commentid[15] = '1' THEN make_timestamptz(
                   TRY_CAST('0x' || commentid[16:18] || commentid[10:13] || commentid[1:8] AS BIGINT) // 10
                   + epoch_us(TIMESTAMP '1582-10-15')) END AS commented_at
        FROM video_comments
    )"""

DOCUMENTS = f"""
    files AS (
        SELECT file_path, split_part(file_path, '/', 1) AS folder,
               CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN TRY_CAST(body AS JSON) END AS doc
        FROM staged_files
        WHERE file_path LIKE '%/%.json' AND file_path <> split_part(file_path, '/', 1) || '/_manifest.json'
    ),
    parsed AS (
        SELECT *, {json_text("doc", "video_id")} AS video_id, {json_text("doc", "title")} AS title,
               {json_text("doc", "description")} AS description,
               {json_text("doc", "published_at")} AS published_at,
               {json_true("doc", "transcript.available")} AS has_transcript
        FROM files
    )"""

STAGED = f"""{DOCUMENTS},
    staged AS (
        SELECT * FROM parsed WHERE folder = 'staging' AND video_id <> ''
        QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY file_path) = 1
    )"""
