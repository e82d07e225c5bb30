"""DuckDB reference SQL for the queries in `broadcasters`."""

from airtally.plans.common_sql import (
    DAY_FILES,
    LENGTH_S,
    LOOKUPS,
    PROFILES,
    STREAMS,
    VIDEOS,
    has_word,
    integer,
    join_tags,
)

_DESCRIPTION_HAS_WORD = "coalesce(contains(upper(description), 'VTUBER'), false)"

DISTINCT_BROADCASTERS = f"""
WITH {DAY_FILES},
sources AS (
    SELECT user_id, cohort, true AS imported FROM ended_streams
    UNION ALL SELECT user_id, cohort, false FROM stream_records WHERE user_id IS NOT NULL
)
SELECT user_id, bool_or(cohort = 'tagIds') AS in_old, bool_or(cohort = 'tagIds_tags') AS in_new,
       bool_or(imported) AS imported
FROM sources GROUP BY user_id
"""

LOOKUP_BATCHES = """
WITH numbered AS (
    SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS n
    FROM ended_streams GROUP BY user_id
)
SELECT n // 100 AS batch_no, CAST(count(*) AS INTEGER) AS id_count,
       string_agg('id=' || user_id, '&' ORDER BY user_id) AS users_query,
       string_agg('broadcaster_id=' || user_id, '&' ORDER BY user_id) AS channels_query
FROM numbered GROUP BY 1
"""

UNANSWERED_LOOKUPS = f"""
WITH {LOOKUPS},
pairs AS (
    SELECT endpoint, request_id, has_data, unnest(string_split(request_key, '&')) AS pair
    FROM responses WHERE endpoint IN ('users', 'channels')
),
asked AS (SELECT *, {integer("regexp_extract(pair, '=(.*)', 1)")} AS id FROM pairs),
answered AS (
    SELECT 'users' AS endpoint, id FROM user_items UNION SELECT 'channels', id FROM channel_items
)
SELECT endpoint, id, count(DISTINCT request_id) AS requests,
       CASE WHEN bool_or(has_data) THEN 'absent' ELSE 'failed' END AS cause
FROM asked ANTI JOIN answered USING (endpoint, id) WHERE id IS NOT NULL GROUP BY endpoint, id
"""

FLATTEN_USER_PAGES = f"""
WITH {LOOKUPS}
SELECT * FROM user_items
"""

FLATTEN_CHANNEL_PAGES = f"""
WITH {LOOKUPS}
SELECT request_id, fetched_at, item_no, id AS broadcaster_id, login AS broadcaster_login,
       broadcaster_name, {join_tags("tags")} AS tags
FROM channel_items
"""

BUILD_PROFILE_TABLE = f"""
WITH {LOOKUPS}
SELECT id,
       CASE WHEN u.id IS NULL THEN 'channel' WHEN c.id IS NULL THEN 'user' ELSE 'both' END AS side,
       login, display_name, description, {join_tags("tags")} AS channel_tags
FROM last_users u FULL JOIN last_channels c USING (id, login)
WHERE id IN (SELECT user_id FROM ended_streams)
"""

UPSERT_ACCOUNTS = f"""
WITH {LOOKUPS},
stored AS (SELECT * REPLACE (make_timestamp(epoch_us(created_at)) AS created_at) FROM accounts),
offered AS (SELECT * EXCLUDE (request_id, fetched_at, item_no) FROM last_users)
SELECT id, 'missing' AS action, * EXCLUDE (id) FROM stored WHERE id NOT IN (SELECT id FROM offered)
UNION ALL
SELECT id, 'unchanged', * EXCLUDE (id) FROM (FROM offered INTERSECT FROM stored)
UNION ALL
SELECT id, CASE WHEN id IN (SELECT id FROM stored) THEN 'updated' ELSE 'inserted' END,
       * EXCLUDE (id)
FROM (FROM offered EXCEPT FROM stored)
"""

EXPORT_PROFILES_CSV = f"""
WITH {PROFILES}
SELECT id, side, nullif(login, '') AS login, nullif(display_name, '') AS display_name,
       nullif(description, '') AS description, {join_tags("tags")} AS channel_tags,
       CAST(list_count(tags) AS INTEGER) AS tag_count
FROM profiles
"""

PROFILE_TAG_REPORT = f"""
WITH {PROFILES},
counts AS (
    SELECT 'channel_tag' AS measure, count(*) FILTER ({has_word("tags")}) AS matches,
           count(*) AS profiles
    FROM profiles
    UNION ALL SELECT 'description', count(*) FILTER ({_DESCRIPTION_HAS_WORD}), count(*) FROM profiles
)
SELECT *, matches / nullif(profiles, 0) AS share,
       printf('%.2f%%', round_even(10000 * matches / nullif(profiles, 0), 0) / 100) AS share_text
FROM counts
"""

SELF_DESCRIBED_PROFILES = f"""
WITH {PROFILES}
SELECT id, side, login, {has_word("tags")} AS channel_tagged, {_DESCRIPTION_HAS_WORD} AS described
FROM profiles WHERE channel_tagged OR described
"""

BROADCASTER_SCORECARD = f"""
WITH {STREAMS}, {VIDEOS},
activity AS (
    SELECT user_id, count(*) AS streams, CAST(sum(greatest({LENGTH_S}, 0)) AS BIGINT) AS airtime_s
    FROM streams GROUP BY user_id
)
SELECT user_id, login, streams, airtime_s,
       (SELECT count(*) FROM videos v WHERE v.user_id = s.user_id) AS videos,
       (SELECT CAST(coalesce(sum(view_count), 0) AS BIGINT) FROM videos v
        WHERE v.user_id = s.user_id) AS total_views,
       {_DESCRIPTION_HAS_WORD} AS described, {has_word("tags")} AS channel_tagged
FROM activity s LEFT JOIN accounts ON id = user_id LEFT JOIN channels ON broadcaster_id = user_id
"""

BROADCASTER_NAME_HISTORY = f"""
WITH {STREAMS}, {VIDEOS},
observed AS (
    SELECT * FROM (
        SELECT user_id, user_login, user_name, started_at AS seen_at FROM ended
        UNION ALL SELECT user_id, user_login, user_name, fetched_at FROM snapshots)
    WHERE user_login IS NOT NULL AND user_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, seen_at ORDER BY user_login DESC, user_name DESC) = 1
),
changes AS (
    SELECT * FROM observed WINDOW w AS (PARTITION BY user_id ORDER BY seen_at)
    QUALIFY lag([user_login, user_name]) OVER w IS DISTINCT FROM [user_login, user_name]
)
SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS version_no, user_login, user_name,
       seen_at AS valid_from, lead(seen_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY user_id ORDER BY seen_at)
"""
