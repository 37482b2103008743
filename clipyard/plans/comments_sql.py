"""DuckDB reference queries for the comment jobs."""

from clipyard.plans.shared_sql import COMMENTS

NEWEST_COMMENTS_PER_VIDEO = f"""
    WITH {COMMENTS}
    SELECT videoid,
           row_number() OVER (PARTITION BY videoid ORDER BY commented_at DESC NULLS LAST, commentid)::INT
               AS position,
           commentid, commented_at, comment, userid, firstname, lastname
    FROM comments LEFT JOIN user_profiles USING (userid) QUALIFY position <= 5
"""

USER_COMMENTS_VIEW = f"""
    WITH {COMMENTS}
    SELECT userid, row_number() OVER (PARTITION BY userid ORDER BY commented_at DESC NULLS LAST, commentid) AS position,
           commentid, commented_at, videoid, comment, sentiment_score
    FROM comments WHERE userid IS NOT NULL
"""

COMMENT_SENTIMENT_SUMMARY = f"""
    WITH {COMMENTS},
    scored AS (
        SELECT *, CASE WHEN sentiment_score BETWEEN 0 AND 1 THEN sentiment_score::DOUBLE END AS score FROM comments
    ),
    subjects AS (
        SELECT 'video' AS subject_kind, videoid AS subject_id, score FROM scored
        UNION ALL SELECT 'user', userid, score FROM scored WHERE userid IS NOT NULL
    )
    SELECT subject_kind, subject_id, count(*) AS comment_count, count(score) AS scored_count,
           avg(score) AS avg_sentiment, count(*) FILTER (score < 0.25) / nullif(count(score), 0) AS toxic_share
    FROM subjects GROUP BY ALL
"""

NEGATIVE_COMMENTS = f"""
    WITH {COMMENTS}
    SELECT commentid, videoid, c.userid, comment, sentiment_score, name AS video_name, v.userid AS uploaderid
    FROM comments c LEFT JOIN videos v USING (videoid)
    WHERE sentiment_score >= 0 AND sentiment_score < 0.25
      AND commentid NOT IN (SELECT contentid FROM content_moderation)
"""

DELETE_COMMENT_RANGES = f"""
    WITH {COMMENTS}
    SELECT commentid, videoid, userid, commented_at FROM comments c
    WHERE NOT EXISTS (
        FROM video_changes d
        WHERE d.videoid = c.videoid AND change_type = 'delete' AND coalesce(commented_at <= write_time, true))
"""
