"""DuckDB reference queries for the tag jobs."""

from clipyard.plans.shared_sql import VIDEO_TAGS

TAG_COUNTS_BY_LETTER = f"""
    WITH {VIDEO_TAGS}
    SELECT tag, lower(left(tag, 1)) AS first_letter, count(*) AS video_count FROM video_tags GROUP BY tag
"""

TAG_DIMENSION = f"""
    WITH {VIDEO_TAGS},
    companions AS (
        SELECT a.tag, b.tag AS other
        FROM video_tags a JOIN video_tags b ON a.videoid = b.videoid AND a.tag <> b.tag
        GROUP BY a.tag, b.tag
        QUALIFY row_number() OVER (PARTITION BY a.tag ORDER BY count(*) DESC, b.tag) <= 5
    )
    SELECT tag, list_sort(list_distinct(list(other))) AS related_tags,
           CASE WHEN tag IN ('nosql', 'database') THEN 'Technology'
                WHEN tag IN ('tutorial', 'demo', 'introduction', 'getting_started') THEN 'Tutorial'
                WHEN tag IN ('conference', 'talk', 'workshop') THEN 'Event' ELSE 'General' END AS category
    FROM (SELECT DISTINCT tag FROM video_tags) LEFT JOIN companions USING (tag) GROUP BY tag
"""

VIDEOS_BY_TAG_VIEW = f"""
    WITH {VIDEO_TAGS}
    SELECT tag, videoid, added_date, added_date AS tagged_date, userid, name, preview_image_location
    FROM video_tags JOIN videos USING (videoid)
"""

APPLY_TAG_CHANGES = """
    WITH logs AS (
        SELECT videoid, list(struct_pack(adds := change_type = 'add_tags', tags := coalesce(tags, []))
                             ORDER BY write_time, change_id) AS edits
        FROM video_changes WHERE change_type IN ('add_tags', 'remove_tags') GROUP BY videoid
    ),
    replayed AS (
        SELECT videoid, list_reduce(
            list_prepend(struct_pack(adds := true, tags := coalesce(tags, [])), edits),
            lambda held, edit: struct_pack(adds := true, tags := if(
                edit.adds, held.tags || edit.tags, [t FOR t IN held.tags IF NOT list_contains(edit.tags, t)]))
        ) AS final
        FROM videos FULL JOIN logs USING (videoid)
    )
    SELECT videoid, list_sort(list_distinct([t FOR t IN final.tags IF t <> ''])) AS tags,
           len(tags)::INT AS tag_count
    FROM replayed
"""

TAG_AUTOCOMPLETE = f"""
    WITH {VIDEO_TAGS},
    typed AS (
        SELECT left(tag, unnest(generate_series(1, length(tag)))) AS prefix, tag, count(*) AS video_count
        FROM video_tags GROUP BY tag
    )
    SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY video_count DESC, tag)::INT AS position,
           tag, video_count
    FROM typed QUALIFY position <= 5
"""
