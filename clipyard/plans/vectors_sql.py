"""DuckDB SQL reference queries for the exact vector jobs."""

from clipyard.plans.shared_sql import DELIVERED_VIEWS, JSON_NUMBER, RECORDS, finite

_USABLE = f"""
    usable_videos AS MATERIALIZED (
        SELECT videoid, content_features::DOUBLE[] AS vector FROM videos
        WHERE {finite("content_features")} AND list_bool_or([x <> 0 FOR x IN content_features])
    ),
    usable_tags AS MATERIALIZED (
        SELECT tag, tag_vector::DOUBLE[] AS vector FROM tag_vectors
        WHERE {finite("tag_vector")} AND list_bool_or([x <> 0 FOR x IN tag_vector])
    )"""

VALIDATE_VECTORS = f"""
    WITH inspected AS (
        SELECT videoid, content_features::DOUBLE[] AS vector,
               CASE WHEN vector IS NULL THEN 'missing' WHEN len(vector) = 0 THEN 'empty'
                    WHEN len(vector) <> 384 THEN 'wrong_dimension'
                    WHEN NOT {finite("vector")} THEN 'not_finite' ELSE 'valid' END AS verdict,
               CASE WHEN verdict = 'valid' THEN sqrt(list_sum([x * x FOR x IN vector])) END AS norm
        FROM videos
    )
    SELECT videoid, verdict, verdict IN ('valid', 'missing') AS accepted, len(vector)::INT AS vector_size, norm,
           CASE WHEN verdict = 'valid' THEN [(x / if(norm = 0, 1, norm))::FLOAT FOR x IN vector] END AS unit_vector
    FROM inspected
"""

PARSE_CSV_VECTORS = rf"""
    WITH {RECORDS},
    split AS (
        SELECT line_id, file_name, cell[if(file_name = 'videos', 'content_features', 'preference_vector')] AS raw,
               if(raw LIKE '[%]', [trim(x, ' ') FOR x IN string_split(raw[2:-2], ',')],
                  regexp_extract_all(raw, '[^ ]+')) AS items,
               [TRY_CAST(x AS FLOAT) FOR x IN items] AS vector
        FROM records WHERE file_name IN ('videos', 'user_preferences')
    )
    SELECT line_id, file_name,
           CASE WHEN raw IS NULL THEN 'missing'
                WHEN regexp_full_match(raw, '\[ *\]| *') THEN 'empty'
                WHEN NOT list_bool_and([regexp_full_match(x, '{JSON_NUMBER}|NaN|-?Infinity') FOR x IN items])
                    THEN 'malformed'
                WHEN len(items) <> 16 THEN 'wrong_dimension'
                WHEN NOT {finite("vector", 16)} THEN 'not_finite' ELSE 'valid' END AS verdict,
           CASE WHEN verdict = 'valid' THEN vector END AS parsed_vector
    FROM split
"""

SIMILAR_TO_VIDEO = f"""
    WITH {_USABLE},
    most_viewed AS (
        SELECT videoid AS query_videoid, vector AS wanted FROM usable_videos v
        ORDER BY (SELECT count(DISTINCT activity_id) FROM user_activity a
                  WHERE a.videoid = v.videoid AND activity_type = 'view') DESC, videoid
        LIMIT 1
    ),
    scored AS (
        SELECT query_videoid, videoid, unnest(['cosine', 'dot_product', 'euclidean']) AS metric,
               unnest([list_cosine_similarity(wanted, vector), list_dot_product(wanted, vector),
                       list_distance(wanted, vector)]) AS score
        FROM most_viewed JOIN usable_videos ON videoid <> query_videoid
    )
    SELECT metric,
           row_number() OVER (
               PARTITION BY metric ORDER BY round(score, 6) * if(metric = 'euclidean', 1, -1), videoid
           )::INT AS position,
           query_videoid, videoid, score
    FROM scored QUALIFY position <= 5
"""

NEAREST_VIDEOS_PER_TAG = f"""
    WITH {_USABLE},
    scored AS (
        SELECT tag, videoid, list_cosine_similarity(t.vector, v.vector) AS score FROM usable_tags t, usable_videos v
    )
    SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY round(score, 6) DESC, videoid)::INT AS position,
           videoid, score
    FROM scored QUALIFY position <= 10
"""

HYBRID_SEARCH = f"""
    WITH {_USABLE}, {RECORDS}, {DELIVERED_VIEWS},
    scored AS (
        SELECT tag, videoid, views, list_cosine_similarity(t.vector, v.vector) AS score
        FROM usable_tags t, usable_videos v JOIN delivered_views USING (videoid) WHERE views >= 1000
    )
    SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY round(score, 6) DESC, videoid)::INT AS position,
           videoid, views, score
    FROM scored QUALIFY position <= 10
"""

SIMILAR_TAGS = f"""
    WITH {_USABLE},
    scored AS (
        SELECT a.tag, b.tag AS similar_tag, list_cosine_similarity(a.vector, b.vector) AS score
        FROM usable_tags a JOIN usable_tags b ON a.tag <> b.tag
    )
    SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY round(score, 6) DESC, similar_tag)::INT AS position,
           similar_tag, score
    FROM scored WHERE score > 0.7 QUALIFY position <= 10
"""
