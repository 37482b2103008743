"""DuckDB SQL reference queries for the enhancement jobs."""

from clipyard.plans.shared_sql import DOCUMENTS, STAGED, WHITE_SPACE, json_text, time

ENHANCEMENT_WORKLIST = f"""
    WITH {STAGED},
    pending AS (
        SELECT video_id, title, {json_text("doc", "transcript.text")} AS spoken,
               regexp_extract_all(spoken, '[^{WHITE_SPACE}]+') AS words
        FROM staged
        WHERE has_transcript AND 'enhanced/' || video_id || '.json' NOT IN (SELECT file_path FROM staged_files)
    )
    SELECT video_id, title,
           CASE WHEN len(words) <= 6000 THEN spoken
                ELSE array_to_string(words[:6000], ' ') || repeat(chr(10), 2)
                     || '[Transcript truncated for length]' END AS prompt_text,
           least(len(words), 6000)::INT AS words_used
    FROM pending WHERE spoken <> ''
"""

BUILD_VIDEO_CATALOG = f"""
    WITH {DOCUMENTS},
    described AS (
        SELECT *, coalesce(nullif({json_text("doc", "enhanced_description")}, ''), description) AS best,
               md5(file_path) AS h
        FROM parsed WHERE folder = 'enhanced' AND video_id <> '' AND title <> '' AND published_at <> ''
    )
    SELECT file_path,
           printf('%s-%s-3%s-%x%s-%s', h[1:8], h[9:12], h[14:16], 8 + ('0x' || h[17])::INT % 4, h[18:20], h[21:])
               AS videoid,
           left(title, 255) AS name, left(best, 2000) AS description, {time("published_at")} AS added_date,
           replace(coalesce({json_text("doc", "url")}, ''), 'watch?v=', 'embed/') AS location,
           coalesce({json_text("doc", "thumbnail")}, '') AS preview_image_location,
           list_sort(list_distinct([json_extract_string(t, '$') FOR t IN json_extract(doc, '$.tags[*]')
                                    IF json_type(t) = 'VARCHAR'])) AS tags,
           CASE WHEN regexp_matches(lower(title), 'tutorial|how to|guide|learn') THEN 'Tutorial'
                WHEN regexp_matches(lower(title), 'demo|example|walkthrough') THEN 'Demo'
                WHEN regexp_matches(lower(title), 'conference|talk|keynote|presentation') THEN 'Conference'
                ELSE 'Education' END AS category,
           1 AS location_type, 'G' AS content_rating, 'en' AS language
    FROM described WHERE best <> ''
"""
