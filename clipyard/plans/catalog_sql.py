"""DuckDB reference queries for the catalogue jobs."""

from clipyard.plans.shared_sql import AS_OF, utc_day

LATEST_VIDEOS = f"""
    SELECT videoid, row_number() OVER (ORDER BY added_date DESC, videoid)::INT AS position,
           {utc_day("added_date")} AS day, added_date, name, preview_image_location, userid, content_rating,
           category
    FROM videos WHERE added_date IS NOT NULL QUALIFY position <= 100
"""

LATEST_VIDEOS_PER_DAY = f"""
    SELECT {utc_day("added_date")} AS day,
           row_number() OVER (PARTITION BY day ORDER BY added_date DESC, videoid)::INT AS position,
           videoid, added_date, name, preview_image_location, userid
    FROM videos WHERE added_date IS NOT NULL QUALIFY position <= 5
"""

USER_VIDEOS_VIEW = """
    SELECT videoid, userid, row_number() OVER (PARTITION BY userid ORDER BY added_date DESC, videoid) AS position,
           added_date, name, preview_image_location
    FROM videos WHERE userid IS NOT NULL AND added_date IS NOT NULL
"""

FILTER_VIDEOS = """
    WITH tested AS (
        SELECT *, timezone('UTC', added_date) AS added, unnest(map_entries(MAP {
            'tag': list_contains(tags, 'database'),
            'two_tags': list_has_all(tags, ['database', 'tutorial']),
            'tag_category': list_contains(tags, 'tutorial') AND category = 'Education',
            'family_programming':
                list_contains(tags, 'programming') AND category = 'Education' AND content_rating = 'G',
            'language': language = 'English',
            'closed_range': added BETWEEN TIMESTAMP '2023-06-01' AND TIMESTAMP '2023-06-10',
            'one_day': added::DATE = DATE '2023-06-10'})) AS test
        FROM videos
    )
    SELECT test.key AS filter_name, videoid, name, added_date,
           [t FOR t IN ['database', 'programming', 'tutorial'] IF list_contains(tags, t)] AS shared_tags
    FROM tested WHERE test.value
"""

RECENT_VIDEOS = f"""
    SELECT videoid, name, added_date, ({utc_day(AS_OF)} - {utc_day("added_date")})::INT AS days_since_added
    FROM videos WHERE added_date > {AS_OF} - to_hours(30 * 24)
"""

APPLY_VIDEO_CHANGES = """
    WITH applied AS (
        SELECT videoid, write_time, change_type, TRY_CAST(payload AS JSON) AS doc,
               dense_rank() OVER (ORDER BY write_time, change_id) AS step
        FROM video_changes
        WHERE change_type = 'delete' OR change_type IN ('insert', 'update') AND json_type(doc) = 'OBJECT'
        UNION ALL
        SELECT videoid, NULL, 'insert', to_json(struct_pack(name, description, category, content_rating)), 0
        FROM videos
    ),
    surviving AS (
        FROM applied
        QUALIFY step > coalesce(max(step) FILTER (change_type = 'delete') OVER (PARTITION BY videoid), -1)
    ),
    writes AS (
        SELECT *, change_type = 'insert' OR json_type(doc, field) IN ('VARCHAR', 'NULL') AS is_set,
               CASE WHEN json_type(doc, field) = 'VARCHAR' THEN json_extract_string(doc, field) END AS value
        FROM (SELECT *, unnest(['name', 'description', 'category', 'content_rating']) AS field FROM surviving)
    )
    SELECT videoid,
           last(value ORDER BY step) FILTER (is_set AND field = 'name') AS name,
           last(value ORDER BY step) FILTER (is_set AND field = 'description') AS description,
           last(value ORDER BY step) FILTER (is_set AND field = 'category') AS category,
           last(value ORDER BY step) FILTER (is_set AND field = 'content_rating') AS content_rating,
           max(write_time) AS last_write
    FROM writes GROUP BY videoid
"""

EXPIRE_VIDEOS = f"""
    SELECT videoid,
           added_date + to_seconds(CASE ttl_policy WHEN 'premium' THEN 31536000 WHEN 'test' THEN 604800
                                                   WHEN 'none' THEN NULL ELSE 15552000 END) AS expires_at,
           (epoch_us(expires_at) - epoch_us({AS_OF})) // 1000000 AS seconds_left,
           coalesce(seconds_left < 604800, false) AS expiring_soon
    FROM videos WHERE expires_at IS NULL OR expires_at > {AS_OF}
"""
