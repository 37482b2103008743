"""DuckDB reference queries for the final output of the activity streaming jobs."""

from clipyard.plans.shared_sql import ACTIVITY, utc_day

STREAM_PLAYBACK_COUNTERS = f"""
    WITH {ACTIVITY}
    SELECT videoid, count(*) AS views, coalesce(sum(watch_seconds), 0)::BIGINT AS total_play_time,
           count(*) FILTER (completed) AS complete_views
    FROM activity WHERE activity_type = 'view' AND videoid IS NOT NULL GROUP BY videoid
"""

STREAM_LOGIN_FAILURES = f"""
    WITH {ACTIVITY}
    SELECT email, count(*) AS failed_attempts, max(activity_timestamp) AS last_failed_at, account_locked
    FROM activity JOIN user_credentials USING (userid) WHERE activity_type = 'login_failed' GROUP BY ALL
"""

STREAM_DAILY_VIEWS = f"""
    WITH {ACTIVITY}
    SELECT {utc_day("activity_timestamp")} AS day, videoid, count(*) AS views,
           max(activity_timestamp) AS last_viewed_at
    FROM activity WHERE activity_type = 'view' AND videoid IS NOT NULL GROUP BY ALL
"""

STREAM_HOURLY_ENGAGEMENT = f"""
    WITH {ACTIVITY}
    SELECT videoid, {utc_day("activity_timestamp")} AS day, hour(timezone('UTC', activity_timestamp))::INT AS hour,
           count(*) FILTER (activity_type = 'view') AS views,
           coalesce(sum(watch_seconds) FILTER (activity_type = 'view'), 0)::BIGINT AS watch_time,
           count(*) FILTER (activity_type = 'like') AS likes,
           count(*) FILTER (activity_type = 'view' AND completed) / nullif(views, 0) AS completion_rate
    FROM activity
    WHERE activity_type IN ('view', 'like') AND videoid IS NOT NULL
      AND received_at BETWEEN activity_timestamp - INTERVAL 2 HOURS AND activity_timestamp + INTERVAL 2 HOURS
    GROUP BY 1, 2, 3
"""
