"""DuckDB reference queries for the CSV load jobs."""

from clipyard.plans.shared_sql import RECORDS, finite, integer, string_set, time, uuid

LOAD_CSV_TABLES = f"""
    WITH {RECORDS},
    levels(table_name, load_level) AS (
        VALUES ('users', 1), ('tags', 1), ('user_credentials', 2), ('user_preferences', 2), ('videos', 2),
               ('latest_videos', 3), ('video_playback_stats', 3), ('video_ratings', 3), ('comments', 4),
               ('comments_by_user', 4), ('video_ratings_by_user', 4), ('tag_counts', 5)
    ),
    mistyped AS (
        SELECT line_id
        FROM (SELECT line_id, unnest(map_keys(cell)) AS name, unnest(map_values(cell)) AS value FROM records)
        WHERE value IS NOT NULL AND (
            ends_with(name, 'id') AND {uuid("value")} IS NULL
            OR ends_with(name, '_date') AND {time("value")} IS NULL
            OR name IN ('location_type', 'rating') AND {integer("value", "INT")} IS NULL
            OR name IN ('views', 'total_play_time', 'complete_views',
                        'unique_viewers', 'rating_counter', 'rating_total', 'count')
               AND {integer("value")} IS NULL)
    ),
    good AS (SELECT line_id FROM records WHERE cell[header[1]] IS NOT NULL EXCEPT FROM mistyped)
    SELECT table_name, load_level, count(good.line_id) AS loaded, count(l.line_id) - loaded AS failed,
           failed > 100 AS over_limit
    FROM levels LEFT JOIN csv_lines l ON file_name = table_name LEFT JOIN good ON good.line_id = l.line_id
    GROUP BY table_name, load_level
"""

LOAD_VIDEOS_CSV = f"""
    WITH {RECORDS},
    typed AS (
        SELECT line_id, cell, {uuid("cell['videoid']")} AS videoid,
               {integer("cell['location_type']", "INT")} AS location_type,
               TRY_CAST(cell['content_features'] AS JSON) AS items,
               [TRY_CAST(x::VARCHAR AS FLOAT) FOR x IN json_extract(items, '$[*]')] AS vector
        FROM records WHERE file_name = 'videos'
    )
    SELECT videoid, {time("cell['added_date']")} AS added_date, cell['description'] AS description,
           cell['location'] AS location, location_type, cell['name'] AS name,
           cell['preview_image_location'] AS preview_image_location, {string_set("cell['tags']")} AS tags,
           CASE WHEN {finite("vector", 16)} THEN vector END AS content_features,
           {uuid("cell['userid']")} AS userid, cell['content_rating'] AS content_rating,
           cell['category'] AS category, cell['language'] AS language
    FROM typed WHERE videoid IS NOT NULL AND (cell['location_type'] IS NULL OR location_type IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY videoid ORDER BY line_id DESC) = 1
"""

MERGE_USERS_CSV = f"""
    WITH {RECORDS},
    writes AS (
        SELECT {uuid("cell['userid']")} AS userid, line_id, unnest(map_entries(cell)) AS entry
        FROM records WHERE file_name = 'users'
    ),
    latest AS (
        SELECT userid, map_from_entries(list(entry)) AS w
        FROM (FROM writes WHERE userid IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY userid, entry.key ORDER BY line_id DESC) = 1)
        GROUP BY userid
    )
    SELECT userid,
           if(map_contains(w, 'created_date'), {time("w['created_date']")}, created_date) AS created_date,
           if(map_contains(w, 'email'), w['email'], email) AS email,
           if(map_contains(w, 'firstname'), w['firstname'], firstname) AS firstname,
           if(map_contains(w, 'lastname'), w['lastname'], lastname) AS lastname,
           if(map_contains(w, 'account_status'), w['account_status'], account_status) AS account_status,
           if(map_contains(w, 'last_login_date'), {time("w['last_login_date']")}, last_login_date)
               AS last_login_date,
           reputation,
           CASE WHEN p.userid IS NULL THEN 'inserted' WHEN w IS NULL THEN 'kept' ELSE 'updated' END AS outcome
    FROM user_profiles p FULL JOIN latest USING (userid)
"""

LOAD_COUNTERS_CSV = f"""
    WITH {RECORDS},
    counters(table_name, counter_name) AS (
        VALUES ('video_playback_stats', 'views'), ('video_playback_stats', 'total_play_time'),
               ('video_playback_stats', 'complete_views'), ('video_playback_stats', 'unique_viewers'),
               ('video_ratings', 'rating_counter'), ('video_ratings', 'rating_total'), ('tag_counts', 'count')
    ),
    increments AS (
        SELECT line_id, table_name, counter_name, cell[counter_name] AS value, {integer("value")} AS amount,
               if(table_name = 'tag_counts', cell['tag'], {uuid("cell['videoid']")}) AS counter_key
        FROM records JOIN counters ON table_name = file_name
    )
    SELECT table_name, counter_key, counter_name, TRY_CAST(coalesce(sum(amount), 0) AS BIGINT) AS total
    FROM increments
    WHERE counter_key IS NOT NULL
      AND line_id NOT IN (SELECT line_id FROM increments WHERE value IS NOT NULL AND amount IS NULL)
    GROUP BY ALL
"""

LOAD_PREFERENCES_CSV = f"""
    WITH {RECORDS},
    lasts AS (
        SELECT {uuid("cell['userid']")} AS userid, cell FROM records
        WHERE file_name = 'user_preferences' AND userid IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY userid ORDER BY line_id DESC) = 1
    ),
    maps AS (
        SELECT userid, map_name, TRY_CAST(cell[map_name] AS JSON) AS doc,
               json_type(doc) = 'OBJECT'
                   AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], json_type(doc, '$.*')) AS is_valid
        FROM (SELECT *, unnest(['tag_preferences', 'category_preferences']) AS map_name FROM lasts)
    ),
    entries AS (
        SELECT userid, map_name, name, arg_max(weight::DOUBLE, place) AS weight
        FROM (SELECT userid, map_name, unnest(json_keys(doc)) AS name, unnest(json_extract(doc, '$.*')) AS weight,
                     generate_subscripts(json_keys(doc), 1) AS place
              FROM maps WHERE is_valid)
        GROUP BY ALL
    )
    SELECT userid, map_name,
           CASE WHEN is_valid THEN list_sort(list_distinct(list(name))) END AS entry_keys,
           CASE WHEN is_valid THEN count(name)::INT END AS entry_count,
           min(weight) AS min_weight, max(weight) AS max_weight,
           CASE WHEN is_valid THEN coalesce(sum(weight), 0) END AS sum_weight, avg(weight) AS avg_weight
    FROM maps LEFT JOIN entries USING (userid, map_name) GROUP BY userid, map_name, is_valid
"""

REPAIR_TAGS_CSV = rf"""
    WITH {RECORDS},
    split AS (
        SELECT line_id, regexp_full_match(line, '(?s)[^,"]*,\{{.*\}},[^,"]*') AS repaired,
               regexp_extract(line, '(?s)^([^,]*),(.*),([^,]*)$', ['a', 'b', 'c']) AS piece,
               [CASE WHEN lower(c) NOT IN ('', 'null') THEN c END
                FOR c IN if(repaired, [piece['a'], piece['b'], piece['c']], cells)] AS found
        FROM csv_lines LEFT JOIN records USING (line_id, file_name) WHERE file_name = 'tags'
    )
    SELECT found[1] AS tag, {string_set("found[2]")} AS related_tags, found[3] AS category, repaired
    FROM split WHERE found[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY found[1] ORDER BY line_id DESC) = 1
"""

CONVERT_SET_LITERALS = f"""
    WITH {RECORDS},
    literals AS (
        SELECT line_id, file_name,
               coalesce(cells[list_position(header, if(file_name = 'videos', 'tags', 'related_tags'))], '') AS raw
        FROM records WHERE file_name IN ('videos', 'tags')
    )
    SELECT line_id, file_name, if(raw LIKE '{{%}}', '[' || raw[2:-2] || ']', raw) AS set_text,
           raw LIKE '{{%}}' AS changed
    FROM literals
"""

REGISTER_CREDENTIALS_IF_ABSENT = f"""
    WITH {RECORDS}
    SELECT line_id, cell['email'] AS email, {uuid("cell['userid']")} AS userid,
           lower(cell['account_locked']) IN ('true', '1', 'yes') AS account_locked,
           line_id = min(line_id) OVER (PARTITION BY cell['email'])
               AND cell['email'] NOT IN (SELECT email FROM user_credentials) AS applied
    FROM records WHERE file_name = 'user_credentials' AND cell['email'] IS NOT NULL
"""
