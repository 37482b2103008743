"""DuckDB SQL reference queries for the document jobs."""

from clipyard.plans.shared_sql import RECORDS, integer, string_set, time

_VIDEO_DOCUMENTS = f"""{RECORDS},
    firsts AS (
        SELECT cell['videoid'] AS doc_id, cell['name'] AS name, cell['userid'] AS userid,
               {time("cell['added_date']")} AS added_date, {string_set("cell['tags']")} AS tags
        FROM records WHERE file_name = 'videos' AND doc_id IS NOT NULL AND added_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY line_id) = 1
    ),
    played AS (
        SELECT cell['videoid'] AS doc_id, arg_max(struct_pack(
                   views := {integer("cell['views']")},
                   total_play_time := {integer("cell['total_play_time']")},
                   complete_views := {integer("cell['complete_views']")},
                   unique_viewers := {integer("cell['unique_viewers']")}), line_id) AS stats
        FROM records WHERE file_name = 'video_playback_stats' GROUP BY 1
    ),
    rated AS (
        SELECT cell['videoid'] AS doc_id, arg_max(struct_pack(
                   rating_counter := {integer("cell['rating_counter']")},
                   rating_total := {integer("cell['rating_total']")}), line_id) AS ratings
        FROM records WHERE file_name = 'video_ratings' GROUP BY 1
    ),
    video_documents AS (FROM firsts LEFT JOIN played USING (doc_id) LEFT JOIN rated USING (doc_id))"""

LOAD_VIDEO_DOCUMENTS = (
    f"WITH {_VIDEO_DOCUMENTS} SELECT * EXCLUDE (tags) FROM video_documents"
)

FILTER_VIDEO_DOCUMENTS = f"""
    WITH {_VIDEO_DOCUMENTS},
    flat AS (
        SELECT doc_id, name, stats.views,
               CASE WHEN ratings.rating_counter > 0 THEN ratings.rating_total / ratings.rating_counter END
                   AS avg_rating
        FROM video_documents
    )
    SELECT 'popular' AS filter_name, * FROM flat WHERE views > 1000
    UNION ALL SELECT 'well_rated', * FROM flat WHERE avg_rating > 4
    UNION ALL SELECT 'popular_and_well_rated', * FROM flat WHERE views > 1000 AND avg_rating > 4
    UNION ALL SELECT 'popular_with_tag', * FROM flat
        WHERE views > 1000 AND doc_id IN (SELECT doc_id FROM video_documents WHERE 'tutorial' IN tags)
"""

LOAD_DOCUMENT_COLLECTIONS = f"""
    WITH {RECORDS},
    firsts AS (
        SELECT replace(file_name, '_by_user', '') AS collection_name,
               CASE file_name WHEN 'users' THEN cell['userid'] WHEN 'comments' THEN cell['commentid']
                    WHEN 'tags' THEN cell['tag']
                    WHEN 'video_ratings_by_user'
                    THEN coalesce(cell['userid'], 'unknown') || '_' || coalesce(cell['videoid'], 'unknown')
               END AS doc_id,
               line_id, list_sort([name FOR name IN header IF cell[name] IS NOT NULL]) AS field_names
        FROM records WHERE doc_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY file_name, doc_id ORDER BY line_id) = 1
    ),
    counts AS (
        SELECT 'tags' AS collection_name, cell['tag'] AS doc_id, {integer("cell['count']")} AS usage_count
        FROM records WHERE file_name = 'tag_counts'
        QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY line_id DESC) = 1
    )
    SELECT * FROM firsts LEFT JOIN counts USING (collection_name, doc_id)
"""
