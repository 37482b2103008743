"""DuckDB SQL reference queries for the engagement jobs."""

from clipyard.plans.shared_sql import ACTIVITY, utc_day

PLAYBACK_STATS = f"""
    WITH {ACTIVITY},
    counted AS (
        SELECT videoid, count(*) AS views, coalesce(sum(watch_seconds), 0)::BIGINT AS total_play_time,
               count(*) FILTER (completed) AS complete_views, count(DISTINCT userid) AS unique_viewers
        FROM activity WHERE activity_type = 'view' AND videoid IS NOT NULL GROUP BY videoid
    )
    SELECT *, complete_views * 100 / views AS completion_pct, total_play_time / views AS avg_watch_seconds,
           total_play_time * sum(views) OVER () > views * sum(total_play_time) OVER () AS above_average
    FROM counted
"""

ENGAGEMENT_ROLLUP = f"""
    WITH {ACTIVITY}
    SELECT grain, videoid,
           timezone('UTC', date_trunc(grain, timezone('UTC', activity_timestamp))::TIMESTAMP) AS period_start,
           count(*) FILTER (activity_type = 'view') AS views,
           coalesce(sum(watch_seconds) FILTER (activity_type = 'view'), 0)::BIGINT AS watch_time,
           count(*) FILTER (activity_type = 'like') AS likes,
           count(*) FILTER (activity_type = 'comment') AS comment_count,
           count(*) FILTER (activity_type = 'share') AS shares,
           watch_time / nullif(views, 0) AS avg_watch_time,
           count(*) FILTER (activity_type = 'view' AND completed) / nullif(views, 0) AS completion_rate
    FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM activity)
    WHERE activity_type IN ('view', 'like', 'comment', 'share') AND videoid IS NOT NULL
    GROUP BY 1, 2, 3
"""

USER_DAY_ACTIVITY = f"""
    WITH {ACTIVITY}
    SELECT userid, {utc_day("activity_timestamp")} AS day, count(*) AS event_count,
           count(*) FILTER (activity_type = 'view') AS views, count(*) FILTER (activity_type = 'like') AS likes,
           count(*) FILTER (activity_type = 'rate') AS ratings,
           count(*) FILTER (activity_type = 'comment') AS comment_count,
           count(*) FILTER (activity_type = 'share') AS shares,
           event_count - views - likes - ratings - comment_count - shares AS other_events,
           min(activity_timestamp) AS first_at, max(activity_timestamp) AS last_at, account_status
    FROM activity LEFT JOIN user_profiles USING (userid)
    WHERE userid IS NOT NULL GROUP BY userid, day, account_status
"""

ACTIVITY_TIMELINE = f"""
    WITH {ACTIVITY}
    SELECT activity_id, userid, {utc_day("activity_timestamp")} AS day,
           row_number() OVER (
               PARTITION BY userid, day ORDER BY activity_type, activity_timestamp DESC, activity_id) AS position,
           activity_type, activity_timestamp
    FROM activity WHERE userid IS NOT NULL
"""

SITE_TRAFFIC = f"""
    WITH {ACTIVITY}
    SELECT timezone('UTC', time_bucket(INTERVAL 15 MINUTES, timezone('UTC', activity_timestamp))) AS bucket_start,
           activity_type, count(*) AS event_count, count(DISTINCT userid) AS user_count
    FROM activity GROUP BY ALL
"""
