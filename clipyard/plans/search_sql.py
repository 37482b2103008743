"""DuckDB reference queries for the text search jobs."""

from clipyard.plans.shared_sql import VIDEO_TAGS

_OCCURRENCES = rf"""{VIDEO_TAGS},
    texts AS (
        SELECT videoid, 'name' AS field_name, name AS content FROM videos
        UNION ALL SELECT videoid, 'description', description FROM videos
        UNION ALL SELECT videoid, 'tags', tag FROM video_tags
    ),
    occurrences AS (
        SELECT unnest(regexp_extract_all(strip_accents(lower(content)), '[\pL\pN]+')) AS term, videoid, field_name
        FROM texts
    ),
    spread AS (SELECT term, count(DISTINCT videoid) AS video_count FROM occurrences GROUP BY term)"""

BUILD_SEARCH_INDEX = f"""
    WITH {_OCCURRENCES}
    SELECT term, videoid, field_name, count(*)::INT AS term_count, video_count
    FROM occurrences JOIN spread USING (term) GROUP BY ALL
"""

SEARCH_VIDEOS = rf"""
    WITH {_OCCURRENCES},
    searches(query_text) AS (
        SELECT tag FROM tag_vectors
        UNION VALUES ('distributed database tutorial'), ('database performance optimization')
    ),
    wanted AS (
        SELECT DISTINCT query_text,
               unnest(regexp_extract_all(strip_accents(lower(query_text)), '[\pL\pN]+')) AS term
        FROM searches
    ),
    scored AS (
        SELECT query_text, videoid, sum(ln((SELECT count(*) + 1 FROM videos) / (video_count + 1))) AS score
        FROM wanted JOIN occurrences USING (term) JOIN spread USING (term) GROUP BY query_text, videoid
    )
    SELECT query_text,
           row_number() OVER (PARTITION BY query_text ORDER BY round(score, 6) DESC, videoid)::INT AS position,
           videoid, score
    FROM scored QUALIFY position <= 10
"""

SUGGEST_TERMS = r"""
    WITH texts AS (SELECT videoid, unnest(list_append(tags, name)) AS content FROM videos),
    common AS (
        SELECT term, count(DISTINCT videoid) AS video_count
        FROM (SELECT videoid, unnest(regexp_extract_all(lower(content), '[\pL\pN]+')) AS term FROM texts)
        GROUP BY term HAVING video_count * 10 >= (SELECT count(*) FROM videos)
    )
    SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY video_count DESC, term)::INT AS position,
           term, video_count
    FROM (SELECT left(term, unnest(generate_series(1, length(term)))) AS prefix, * FROM common)
    QUALIFY position <= 5
"""
