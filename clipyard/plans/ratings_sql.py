"""DuckDB SQL reference queries for the rating jobs."""

from clipyard.plans.shared_sql import (
    CURRENT_RATINGS,
    DELIVERED_VIEWS,
    RECORDS,
    VIDEO_TAGS,
    integer,
)

VIDEO_RATING_TOTALS = f"""
    WITH {CURRENT_RATINGS}
    SELECT videoid, count(rating) AS rating_counter, coalesce(sum(rating), 0)::BIGINT AS rating_total,
           count(*) FILTER (rating = 1) AS stars_1, count(*) FILTER (rating = 2) AS stars_2,
           count(*) FILTER (rating = 3) AS stars_3, count(*) FILTER (rating = 4) AS stars_4,
           count(*) FILTER (rating = 5) AS stars_5,
           coalesce((20 * rating_total + rating_counter) // nullif(2 * rating_counter, 0) / 10, 0) AS avg_rating,
           avg(rating) AS avg_rating_raw
    FROM videos FULL JOIN current_ratings USING (videoid) GROUP BY videoid
"""

WEIGHTED_RATINGS = f"""
    WITH {CURRENT_RATINGS}
    SELECT videoid, count(reputation) AS counted_ratings,
           coalesce(floor(sum(rating::BIGINT * reputation) / counted_ratings + 0.5) / 10, 0) AS weighted_rating
    FROM current_ratings LEFT JOIN user_profiles USING (userid) GROUP BY videoid
"""

USER_PREFERENCES = f"""
    WITH {CURRENT_RATINGS}, {VIDEO_TAGS},
    interests AS (
        SELECT videoid, true AS is_tag, tag AS name FROM video_tags
        UNION ALL SELECT videoid, false, category FROM videos WHERE category IS NOT NULL
    ),
    weights AS (
        SELECT userid, is_tag, name,
               floor(100 * sum(rating) / max(sum(rating)) OVER (PARTITION BY userid, is_tag) + 0.5) / 100 AS weight
        FROM current_ratings JOIN interests USING (videoid) GROUP BY userid, is_tag, name
    )
    SELECT userid,
           coalesce(list(struct_pack(name, weight) ORDER BY name) FILTER (is_tag), []) AS tag_preferences,
           coalesce(list(struct_pack(name, weight) ORDER BY name) FILTER (NOT is_tag), []) AS category_preferences,
           coalesce(array_to_string((list(name ORDER BY weight DESC, name) FILTER (is_tag))[:10], ' '), '')
               AS preference_text
    FROM user_profiles LEFT JOIN weights USING (userid) GROUP BY userid
"""

POPULARITY_LEADERBOARD = f"""
    WITH {CURRENT_RATINGS},
    counted AS (
        SELECT videoid, name,
               (SELECT count(DISTINCT activity_id) FROM user_activity a
                WHERE a.videoid = v.videoid AND activity_type = 'view') AS views,
               (SELECT count(*) FROM current_ratings r WHERE r.videoid = v.videoid) AS rating_counter,
               (SELECT coalesce(sum(rating), 0)::BIGINT FROM current_ratings r WHERE r.videoid = v.videoid)
                   AS rating_total
        FROM videos v
    ),
    scored AS (
        SELECT *, log10(greatest(views, 1)) * rating_total / greatest(rating_counter, 1) AS popularity FROM counted
    )
    SELECT videoid, row_number() OVER (ORDER BY round(popularity, 6) DESC, videoid) AS position,
           name, views, rating_counter, rating_total, popularity
    FROM scored QUALIFY position <= greatest(count(*) OVER () // 5, 1)
"""

POPULAR_AND_GOOD = f"""
    WITH {RECORDS}, {DELIVERED_VIEWS},
    rated AS (
        SELECT lower(cell['videoid']) AS videoid,
               sum({integer("cell['rating_counter']")})::BIGINT AS rating_counter,
               sum({integer("cell['rating_total']")}) / nullif(rating_counter, 0) AS avg_rating
        FROM records WHERE file_name = 'video_ratings' GROUP BY 1
    )
    SELECT videoid, name, views, rating_counter, avg_rating
    FROM videos JOIN delivered_views USING (videoid) JOIN rated USING (videoid)
    WHERE views > 1000 AND rating_counter > 0 AND avg_rating > 4
"""
