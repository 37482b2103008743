"""DuckDB SQL reference queries for the data quality jobs."""

from clipyard.plans.shared_sql import RECORDS, VIDEO_TAGS, time, uuid

FOREIGN_KEY_SUMMARY = """
    WITH rules(table_name, column_name) AS (
        VALUES ('user_credentials', 'email'), ('user_credentials', 'userid'), ('videos', 'userid'),
               ('video_comments', 'userid'), ('video_comments', 'videoid'),
               ('user_ratings', 'userid'), ('user_ratings', 'videoid')
    ),
    children(table_name, column_name, value) AS (
        SELECT 'user_credentials', 'email', email FROM user_credentials
        UNION ALL SELECT 'user_credentials', 'userid', userid FROM user_credentials
        UNION ALL SELECT 'videos', 'userid', userid FROM videos
        UNION ALL SELECT 'video_comments', 'userid', userid FROM video_comments
        UNION ALL SELECT 'video_comments', 'videoid', videoid FROM video_comments
        UNION ALL SELECT 'user_ratings', 'userid', userid FROM user_ratings
        UNION ALL SELECT 'user_ratings', 'videoid', videoid FROM user_ratings
    ),
    parents(column_name, value) AS (
        SELECT 'email', email FROM user_profiles
        UNION SELECT 'userid', userid FROM user_profiles
        UNION SELECT 'videoid', videoid FROM videos
    ),
    broken AS (SELECT *, value IS NULL AS is_null FROM children ANTI JOIN parents USING (column_name, value))
    SELECT table_name, column_name, count(*) FILTER (is_null) AS null_rows, count(value) AS orphan_rows,
           list_sort(list_distinct(list(value)))[:5] AS examples, count(is_null) = 0 AS passed
    FROM rules LEFT JOIN broken USING (table_name, column_name) GROUP BY ALL
"""

VALIDATE_CSV_FOREIGN_KEYS = f"""
    WITH {RECORDS},
    rules(column_name, parent, files) AS (
        VALUES ('userid', 'users', ['user_credentials', 'videos', 'comments', 'comments_by_user',
                                    'video_ratings_by_user', 'user_preferences']),
               ('videoid', 'videos', ['comments', 'comments_by_user', 'video_ratings_by_user']),
               ('email', 'users', ['user_credentials'])
    ),
    parents AS (
        SELECT column_name, cell[column_name] AS missing_value FROM records JOIN rules ON file_name = parent
    ),
    children AS (
        SELECT line_id, column_name, file_name, cell[column_name] AS missing_value
        FROM records JOIN rules ON list_contains(files, file_name)
    )
    SELECT * FROM children ANTI JOIN parents USING (column_name, missing_value)
"""

INFER_CSV_COLUMN_TYPES = rf"""
    WITH {RECORDS},
    counted AS (
        SELECT file_name, column_name,
               CASE WHEN value = '' THEN 'absent'
                    WHEN {uuid("value")} IS NOT NULL THEN 'uuid'
                    WHEN {time("value")} IS NOT NULL THEN 'timestamp'
                    WHEN regexp_full_match(value, '-?\d+') THEN 'integer'
                    WHEN value LIKE '[%]' THEN 'array'
                    WHEN regexp_full_match(value, '-?\d+\.\d+') THEN 'float'
                    WHEN value LIKE '{{%":%}}' THEN 'map'
                    WHEN value LIKE '{{%}}' THEN 'set'
                    WHEN lower(value) IN ('true', 'false') THEN 'boolean' ELSE 'text' END AS value_type,
               count(*) AS cell_count
        FROM (SELECT file_name, unnest(header) AS column_name, unnest(cells) AS value FROM records) GROUP BY ALL
    )
    SELECT *, value_type <> 'absent' AND NOT EXISTS (
               FROM counted o
               WHERE o.file_name = c.file_name AND o.column_name = c.column_name AND o.value_type <> 'absent'
                 AND (-o.cell_count, o.value_type) < (-c.cell_count, c.value_type)) AS prevailing
    FROM counted c
"""

DATASET_STATS = f"""
    WITH {VIDEO_TAGS},
    uploads AS (SELECT count(*) AS n FROM videos WHERE userid IS NOT NULL GROUP BY userid),
    discussions AS (SELECT count(DISTINCT commentid) AS n FROM video_comments GROUP BY videoid)
    SELECT (SELECT count(*) FROM user_profiles) AS user_count,
           (SELECT count(*) FROM videos) AS video_count,
           (SELECT count(DISTINCT commentid) FROM video_comments) AS comment_count,
           (SELECT count(DISTINCT tag) FROM video_tags) AS tag_count,
           (SELECT coalesce(min(n), 0) FROM uploads) AS min_videos_per_user,
           (SELECT coalesce(max(n), 0) FROM uploads) AS max_videos_per_user,
           (SELECT coalesce(avg(n), 0) FROM uploads) AS avg_videos_per_user,
           (SELECT coalesce(min(n), 0) FROM discussions) AS min_comments_per_video,
           (SELECT coalesce(max(n), 0) FROM discussions) AS max_comments_per_video,
           (SELECT coalesce(avg(n), 0) FROM discussions) AS avg_comments_per_video
"""
