"""DuckDB reference queries for the final output of the content streaming jobs."""

from clipyard.plans.shared_sql import (
    AS_OF,
    COMMENTS,
    CURRENT_RATINGS,
    DOCUMENTS,
    time,
    utc_day,
)

STREAM_RATING_TOTALS = f"""
    WITH {CURRENT_RATINGS}
    SELECT videoid, count(*) AS rating_counter, sum(rating)::BIGINT AS rating_total,
           (20 * rating_total + rating_counter) // (2 * rating_counter) / 10 AS avg_rating
    FROM current_ratings GROUP BY videoid
"""

STREAM_COMMENT_VIEWS = f"""
    WITH {COMMENTS}
    SELECT commentid, userid, videoid, comment, sentiment_score, commented_at, {utc_day("commented_at")} AS day
    FROM comments WHERE commented_at IS NOT NULL AND userid IS NOT NULL
"""

STREAM_VIDEO_EXPIRY = f"""
    WITH deciding AS (
        FROM video_changes WHERE change_type IN ('insert', 'update', 'delete')
        QUALIFY row_number() OVER (PARTITION BY videoid ORDER BY write_time DESC, change_id DESC) = 1
    )
    SELECT videoid, change_id, write_time,
           CASE WHEN ttl_seconds > 0 THEN write_time + to_seconds(ttl_seconds) END AS expires_at
    FROM deciding WHERE change_type <> 'delete' AND coalesce(expires_at > {AS_OF}, true)
"""

STREAM_STAGED_INGEST = f"""
    WITH {DOCUMENTS}
    SELECT video_id, file_path, title, {time("published_at")} AS published_at, has_transcript,
           coalesce(json_array_length(doc, '$.transcript.segments'), 0)::INT AS segment_count
    FROM parsed
    WHERE folder = 'staging' AND video_id <> '' AND title <> '' AND parsed.published_at <> '' AND description <> ''
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY file_path) = 1
"""
