"""DuckDB reference queries for the moderation jobs."""

from clipyard.plans.shared_sql import AS_OF, COMMENTS

FILL_MODERATION_DEFAULTS = f"""
    SELECT contentid,
           coalesce(flagid, printf('%s-%s-3%s-%x%s-%s', h[1:8], h[9:12], h[14:16],
                                   8 + ('0x' || h[17])::INT % 4, h[18:20], h[21:])) AS flagid,
           content_type, status, reviewer, coalesce(review_date, {AS_OF}) AS review_date,
           m.flagid IS NULL OR m.review_date IS NULL AS defaulted
    FROM (SELECT *, md5(contentid) AS h FROM content_moderation) m
"""

MODERATION_STATUS_COUNTS = """
    WITH known AS (
        SELECT contentid, review_date, coalesce(content_type, 'unknown') AS content_type,
               coalesce(status, 'unknown') AS status
        FROM content_moderation
    ),
    newest AS (
        FROM known QUALIFY row_number() OVER (
            PARTITION BY contentid ORDER BY review_date DESC NULLS LAST, status DESC, content_type DESC) = 1
    )
    SELECT content_type, status, count(*) AS content_count, max(review_date) AS last_review
    FROM newest GROUP BY ALL
"""

MODERATION_QUEUE = f"""
    WITH {COMMENTS},
    flags AS (
        SELECT contentid, flagid, content_type, min(review_date) AS flagged_at,
               repeat('*', max(length(flagged_reason))) AS masked_reason
        FROM content_moderation GROUP BY contentid, flagid, content_type
        HAVING bool_or(status = 'pending') AND NOT bool_or(status IN ('approved', 'rejected'))
    )
    SELECT flags.*, coalesce(v.name, c.comment) AS content_text, coalesce(v.userid, c.userid) AS authorid
    FROM flags
    LEFT JOIN videos v ON v.videoid = CASE WHEN content_type = 'video' THEN contentid END
    LEFT JOIN comments c ON c.commentid = CASE WHEN content_type = 'comment' THEN contentid END
"""

MODERATION_AUDIT = """
    SELECT contentid,
           row_number() OVER (PARTITION BY contentid ORDER BY review_date DESC, status DESC, content_type DESC,
                              flagid DESC, reviewer DESC, length(m.flagged_reason) DESC) AS position,
           review_date, status, content_type, flagid, reviewer, repeat('*', length(flagged_reason)) AS flagged_reason
    FROM (SELECT DISTINCT * FROM content_moderation) m
"""
