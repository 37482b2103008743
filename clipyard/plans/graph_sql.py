"""DuckDB SQL reference queries for the graph jobs."""

from clipyard.plans.shared_sql import CURRENT_RATINGS, VIDEO_TAGS

BUILD_GRAPH = f"""
    WITH {VIDEO_TAGS}
    SELECT 'rated' AS label, userid AS source_id, videoid AS target_id, rating, NULL::TIMESTAMPTZ AS added_date
    FROM (SELECT DISTINCT * FROM user_ratings WHERE rating BETWEEN 1 AND 5)
    SEMI JOIN user_profiles USING (userid) SEMI JOIN videos USING (videoid)
    UNION ALL SELECT 'uploaded', userid, videoid, NULL, added_date FROM videos SEMI JOIN user_profiles USING (userid)
    UNION ALL SELECT 'taggedWith', videoid, tag, NULL, NULL FROM video_tags
    UNION ALL SELECT 'user', userid, NULL, NULL, created_date FROM user_profiles
    UNION ALL SELECT 'video', videoid, NULL, NULL, added_date FROM videos
    UNION ALL SELECT 'tag', tag, NULL, NULL, min(added_date) FROM video_tags JOIN videos USING (videoid) GROUP BY tag
"""

TOP_RATED_NEIGHBOURS = f"""
    WITH {CURRENT_RATINGS},
    steps(direction, vertex_id, neighbour_id, rating, rating_date) AS (
        SELECT 'videos_of_user', userid, videoid, rating, rating_date FROM current_ratings
        UNION ALL SELECT 'users_of_video', videoid, userid, rating, rating_date FROM current_ratings
    )
    SELECT direction, vertex_id,
           row_number() OVER (vertex ORDER BY rating DESC, rating_date DESC NULLS LAST, neighbour_id)::INT AS position,
           neighbour_id, rating, count(*) OVER vertex AS neighbour_count
    FROM steps WHERE rating >= 4
    WINDOW vertex AS (PARTITION BY direction, vertex_id)
    QUALIFY position <= 10
"""

GRAPH_HOP_DISTANCES = f"""
    WITH RECURSIVE {VIDEO_TAGS},
    fans AS (
        SELECT DISTINCT videoid, userid
        FROM user_ratings SEMI JOIN user_profiles USING (userid) SEMI JOIN videos USING (videoid)
        WHERE rating IN (4, 5)
    ),
    ties(videoid, label, vertex_id) AS (
        SELECT videoid, 'user', userid FROM fans
        UNION SELECT videoid, 'user', userid FROM videos SEMI JOIN user_profiles USING (userid)
        UNION SELECT videoid, 'tag', tag FROM video_tags
    ),
    steps(label, vertex_id, next_label, next_id) AS MATERIALIZED (
        SELECT 'video', videoid, label, vertex_id FROM ties
        UNION ALL SELECT label, vertex_id, 'video', videoid FROM ties
    ),
    reached(label, vertex_id, hops) USING KEY (label, vertex_id) AS (
        (SELECT 'video', videoid, 0 FROM videos LEFT JOIN fans USING (videoid)
         GROUP BY videoid ORDER BY count(fans.userid) DESC, videoid LIMIT 1)
        UNION ALL
        SELECT DISTINCT next_label, next_id, hops + 1 FROM reached JOIN steps USING (label, vertex_id)
        WHERE NOT EXISTS (FROM recurring.reached seen WHERE seen.label = next_label AND seen.vertex_id = next_id)
    )
    SELECT * FROM reached
"""
