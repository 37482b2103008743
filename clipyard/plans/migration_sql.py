"""DuckDB reference queries for the migration jobs."""

from clipyard.plans.shared_sql import RECORDS, date, integer, string_set, time, uuid

MIGRATE_LATEST_VIDEOS = f"""
    WITH {RECORDS},
    old AS (
        SELECT *, cell['yyyymmdd'] AS digits, digits[1:4] || '-' || digits[5:6] || '-' || digits[7:] AS dashed
        FROM records WHERE file_name = 'old_latest_videos'
    )
    SELECT {date("dashed")} AS day, {time("cell['added_date']")} AS added_date,
           {uuid("cell['videoid']")} AS videoid, cell['name'] AS name,
           cell['preview_image_location'] AS preview_image_location, {uuid("cell['userid']")} AS userid
    FROM old WHERE day IS NOT NULL AND added_date IS NOT NULL AND videoid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY day, added_date, videoid ORDER BY line_id DESC) = 1
"""

MIGRATE_COMMENTS = f"""
    WITH {RECORDS},
    old AS (
        SELECT {uuid("cell['videoid']")} AS videoid, {uuid("cell['commentid']")} AS commentid,
               {uuid("cell['userid']")} AS userid, cell['comment'] AS comment
        FROM records WHERE file_name = 'old_comments_by_video' AND videoid IS NOT NULL AND commentid IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY videoid, commentid ORDER BY line_id DESC) = 1
    )
    SELECT videoid, commentid, if(o.videoid IS NULL, s.userid, o.userid) AS userid,
           if(o.videoid IS NULL, s.comment, o.comment) AS comment, sentiment_score,
           CASE WHEN s.videoid IS NULL THEN 'inserted' WHEN o.videoid IS NULL THEN 'kept' ELSE 'overwritten' END
               AS outcome
    FROM (SELECT DISTINCT * FROM video_comments) s FULL JOIN old o USING (videoid, commentid)
"""

RECONCILE_COMMENT_VIEWS = f"""
    WITH {RECORDS},
    sides AS (
        SELECT file_name, lower(cell['commentid']) AS commentid,
               [cell['comment'], cell['sentiment_score'], lower(cell['userid']), lower(cell['videoid'])] AS held
        FROM records WHERE commentid IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY file_name, commentid ORDER BY line_id DESC) = 1
    ),
    compared AS (
        SELECT commentid, b.held AS ours, v.held AS theirs,
               CASE WHEN v.held IS NULL THEN 'missing' WHEN b.held IS NULL THEN 'extra' ELSE 'changed' END
                   AS problem
        FROM (FROM sides WHERE file_name = 'comments') b
        FULL JOIN (FROM sides WHERE file_name = 'comments_by_user') v USING (commentid)
    )
    SELECT commentid, problem,
           list_filter(['comment', 'sentiment_score', 'userid', 'videoid'],
                       lambda name, i: problem = 'changed' AND ours[i] IS DISTINCT FROM theirs[i])
               AS changed_columns
    FROM compared WHERE ours IS DISTINCT FROM theirs
"""

RECONCILE_TAG_COUNTS = f"""
    WITH {RECORDS},
    delivered AS (
        SELECT {uuid("cell['videoid']")} AS videoid, {string_set("cell['tags']")} AS tags
        FROM records WHERE file_name = 'videos' AND videoid IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY videoid ORDER BY line_id DESC) = 1
    ),
    recounted AS (SELECT tag, count(*) AS n FROM (SELECT unnest(tags) AS tag FROM delivered) GROUP BY tag),
    counters AS (
        SELECT cell['tag'] AS tag, sum({integer("cell['count']")})::BIGINT AS n
        FROM records WHERE file_name = 'tag_counts' GROUP BY 1
    )
    SELECT tag, coalesce(counters.n, 0) AS counter, coalesce(recounted.n, 0) AS video_count,
           video_count - counter AS correction
    FROM counters FULL JOIN recounted USING (tag) WHERE tag <> '' AND correction <> 0
"""
