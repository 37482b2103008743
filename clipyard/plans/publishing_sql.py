"""DuckDB SQL reference queries for the export jobs."""

from clipyard.plans.shared_sql import VIDEO_TAGS, finite

BUILD_DATASET = f"""
    WITH {VIDEO_TAGS},
    published AS (FROM videos SEMI JOIN user_profiles USING (userid)),
    kept_tags AS (SELECT DISTINCT tag FROM video_tags SEMI JOIN published USING (videoid)),
    kept_comments AS (
        SELECT DISTINCT commentid
        FROM video_comments SEMI JOIN published USING (videoid) SEMI JOIN user_profiles USING (userid)
    ),
    kept_ratings AS (
        SELECT DISTINCT videoid, userid
        FROM user_ratings SEMI JOIN published USING (videoid) SEMI JOIN user_profiles USING (userid)
        WHERE rating BETWEEN 1 AND 5
    )
    SELECT 'users' AS table_name, count(*) AS row_count FROM user_profiles
    UNION ALL SELECT 'user_preferences', count(*) FROM user_profiles
    UNION ALL SELECT 'user_credentials', count(*) FROM user_credentials
        WHERE email IN (SELECT email FROM user_profiles) AND userid IN (SELECT userid FROM user_profiles)
    UNION ALL SELECT 'videos', count(*) FROM published
    UNION ALL SELECT 'latest_videos', least(count(added_date), 100) FROM published
    UNION ALL SELECT 'tags', count(*) FROM kept_tags
    UNION ALL SELECT 'tag_counts', count(*) FROM kept_tags
    UNION ALL SELECT 'comments', count(*) FROM kept_comments
    UNION ALL SELECT 'comments_by_user', count(*) FROM kept_comments
    UNION ALL SELECT 'video_ratings_by_user', count(*) FROM kept_ratings
    UNION ALL SELECT 'video_ratings', count(DISTINCT videoid) FROM kept_ratings
    UNION ALL SELECT 'video_playback_stats', count(*) FROM published
        WHERE videoid IN (SELECT videoid FROM user_activity WHERE activity_type = 'view')
"""

EXPORT_VIDEOS_JSON_LINES = f"""
    SELECT videoid, added_date, name, description, tags,
           CASE WHEN {finite("content_features")} THEN content_features END AS content_features, userid
    FROM videos
"""
