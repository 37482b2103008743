"""DuckDB reference queries for the staging jobs."""

from clipyard.functions.labels import TAG_KEYWORDS
from clipyard.plans.shared_sql import DOCUMENTS, STAGED, json_text, json_true, time

COLLECT_VIDEO_METADATA = f"""
    WITH cleaned AS (
        SELECT video_id, left(coalesce(title, 'Untitled'), 255) AS title,
               left(coalesce(description, ''), 2000) AS description, coalesce(published_at, '') AS published_at,
               coalesce(nullif(thumbnails.maxres, ''), nullif(thumbnails.high, ''),
                        nullif(thumbnails.medium, ''), thumbnails.basic, '') AS thumbnail,
               coalesce(channel_title, 'Unknown') AS channel_title
        FROM source_listings WHERE video_id <> ''
        QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY source_kind <> 'channel', listing_id) = 1
    ),
    tagged AS (
        SELECT *, list_sort([replace(k, ' ', '_') FOR k IN {list(TAG_KEYWORDS)}
                             IF contains(lower(title || ' ' || description), k)]) AS found
        FROM cleaned
    )
    SELECT * EXCLUDE (found), CASE WHEN len(found) = 0 THEN ['database'] ELSE found END AS tags FROM tagged
"""

STAGE_VIDEOS_RESUME = """
    WITH firsts AS (
        SELECT *, 'staging/' || video_id || '.json' AS file_path
        FROM source_listings WHERE video_id <> '' AND source_kind = 'channel'
        QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY listing_id) = 1
    ),
    tracks AS (
        SELECT video_id, unnest(caption_tracks) AS track, generate_subscripts(caption_tracks, 1) AS place
        FROM firsts WHERE caption_error IS NULL
    ),
    best AS (
        SELECT video_id, track.language_code, coalesce(track.is_generated, false) AS is_generated,
               list_aggregate([s.text FOR s IN track.segments], 'string_agg', ' ') AS spoken
        FROM tracks WHERE track IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY
            CASE WHEN track.language_code = 'en' THEN coalesce(track.is_generated, false)::INT ELSE 2 END,
            place) = 1
    )
    SELECT video_id, file_path, is_generated IS NOT NULL AS available, language_code, is_generated,
           coalesce(spoken, '') AS transcript_text,
           CASE WHEN is_generated IS NULL THEN coalesce(caption_error, 'no_transcript') END AS error_type
    FROM firsts LEFT JOIN best USING (video_id)
    WHERE (contains(lower(left(title, 255)), 'database') OR contains(lower(left(description, 2000)), 'database'))
      AND file_path NOT IN (SELECT file_path FROM staged_files)
"""

STAGING_MANIFEST = f"""
    WITH {STAGED}
    SELECT video_id, title, published_at, has_transcript, video_id || '.json' AS file_name FROM staged
"""

TRANSCRIPT_STATS = f"""
    WITH {DOCUMENTS},
    described AS (
        SELECT doc IS NOT NULL AS readable, has_transcript,
               {json_true("doc", "transcript.is_generated")} AS by_machine,
               {json_text("doc", "transcript.error_type")} AS error_type
        FROM parsed WHERE folder = 'staging'
    )
    SELECT count(*) FILTER (NOT readable) AS unreadable,
           count(*) FILTER (readable) AS total,
           count(*) FILTER (has_transcript) AS with_transcript,
           count(*) FILTER (readable AND NOT has_transcript) AS without_transcript,
           count(*) FILTER (has_transcript AND by_machine) AS auto_generated,
           count(*) FILTER (has_transcript AND NOT by_machine) AS manual,
           count(*) FILTER (NOT has_transcript AND error_type = 'ip_blocked') AS ip_blocked
    FROM described
"""

TRANSCRIPT_SEGMENTS = f"""
    WITH {STAGED},
    segments AS (
        SELECT video_id, unnest(items) AS segment, generate_subscripts(items, 1)::INT AS segment_no
        FROM (SELECT video_id, json_extract(doc, '$.transcript.segments[*]') AS items FROM staged)
    )
    SELECT video_id, segment_no,
           TRY_CAST(json_extract(segment, '$.start')::VARCHAR AS DOUBLE) AS start_seconds,
           start_seconds + TRY_CAST(json_extract(segment, '$.duration')::VARCHAR AS DOUBLE) AS end_seconds,
           {json_text("segment", "text")} AS segment_text
    FROM segments
"""

MARK_IMPORTED_LISTINGS = f"""
    WITH marked AS (
        SELECT sourceid, video_id, title AS name, {time("published_at")} AS published_at,
               video_id IN (SELECT regexp_extract(location, '(?s).*/embed/(.*)', 1) FROM videos
                            WHERE contains(location, '/embed/')) AS used
        FROM source_listings WHERE video_id <> ''
        QUALIFY row_number() OVER (PARTITION BY sourceid, video_id ORDER BY listing_id) = 1
    )
    SELECT *, CASE WHEN NOT used THEN row_number() OVER (
               PARTITION BY sourceid, used ORDER BY published_at DESC NULLS LAST, video_id) END AS queue_position
    FROM marked
"""
