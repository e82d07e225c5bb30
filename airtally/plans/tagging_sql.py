"""DuckDB SQL reference queries that compute exact results for the `tagging` plans."""

from airtally.plans.common_sql import HAS_TAG_ID, LENGTH_S, SIGHTINGS, STREAMS, has_word


def _links(source_sql: str) -> str:
    return f"""
links AS (
    SELECT DISTINCT user_id, upper(tag) AS tag
    FROM (SELECT user_id, unnest(tags) AS tag FROM {source_sql}) WHERE tag IS NOT NULL
)"""


_PAIRS_CTES = f"""{_links("ended_streams WHERE cohort = 'tagIds_tags'")},
users AS (SELECT tag, count(*) AS n FROM links GROUP BY tag),
pairs AS (
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS together, ua.n AS with_a, ub.n AS with_b
    FROM links a JOIN links b ON a.user_id = b.user_id AND a.tag < b.tag
    JOIN users ua ON ua.tag = a.tag JOIN users ub ON ub.tag = b.tag
    GROUP BY ALL
)"""

TAG_RULE_COMPARISON = f"""
WITH {SIGHTINGS}
SELECT date_trunc('hour', polled_at) AS hour_start, count(DISTINCT id) AS streams,
       count(DISTINCT id) FILTER ({HAS_TAG_ID}) AS by_id,
       count(DISTINCT id) FILTER ({has_word("tags")}) AS by_word,
       count(DISTINCT id) FILTER (is_tagged) AS by_either, by_either / nullif(by_id, 0) AS gain
FROM seen GROUP BY 1
"""

NEAR_MISS_TAGS = f"""
WITH {SIGHTINGS},
uses AS (SELECT id, user_id, upper(unnest(tags)) AS tag FROM seen)
SELECT tag, count(DISTINCT id) AS streams, count(DISTINCT user_id) AS broadcasters,
       count(DISTINCT id) FILTER (id NOT IN (SELECT id FROM tagged)) AS missed_streams
FROM uses WHERE contains(tag, 'VTUBER') AND tag <> 'VTUBER' GROUP BY tag
"""

COHORT_COMPARISON = f"""
WITH {STREAMS},
described AS (
    SELECT *, {HAS_TAG_ID} AS by_id, {has_word("tags")} AS by_word, {LENGTH_S} AS length_s
    FROM all_streams
)
SELECT cohort,
       CASE WHEN by_id AND by_word THEN 'both' WHEN by_id THEN 'id' WHEN by_word THEN 'word'
            ELSE 'neither' END AS selected_by,
       count(*) AS streams, count(DISTINCT user_id) AS broadcasters,
       median(length_s) FILTER (length_s >= 0) AS median_length_s,
       avg(viewer_count) AS mean_viewers, avg(CAST(is_mature AS INTEGER)) AS mature_share
FROM described GROUP BY 1, 2
"""

TAG_COOCCURRENCE = f"""
WITH {_PAIRS_CTES}
SELECT *, together * (SELECT count(DISTINCT user_id) FROM links) / (with_a * with_b) AS lift
FROM pairs WHERE together >= 3
"""

TAG_COMMUNITIES = f"""
WITH RECURSIVE {_PAIRS_CTES},
edges AS (
    SELECT unnest([tag_a, tag_b]) AS here, unnest([tag_b, tag_a]) AS there FROM pairs
    WHERE together >= 2 AND 5 * together >= with_a + with_b - together
      AND 'VTUBER' NOT IN (tag_a, tag_b)
),
reach(tag, reached) AS (
    SELECT tag, tag FROM users WHERE tag <> 'VTUBER'
    UNION SELECT tag, there FROM reach JOIN edges ON here = reached
)
SELECT tag, n AS broadcasters, min(reached) AS community, count(*) AS community_size
FROM reach JOIN users USING (tag) GROUP BY tag, n
"""

SIMILAR_CHANNELS = f"""
WITH {_links("(SELECT broadcaster_id AS user_id, tags FROM channels)")},
sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM links QUALIFY n >= 5)
SELECT a.user_id AS id_a, b.user_id AS id_b, CAST(count(*) AS INTEGER) AS shared,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM sized a JOIN sized b ON a.tag = b.tag AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.n, b.n HAVING 10 * count(*) >= 7 * (a.n + b.n - count(*))
"""

TAG_AFFINITY_RANK = f"""
WITH RECURSIVE {_links("sightings")},
arcs AS (
    SELECT 'user ' || user_id AS here, 'tag ' || tag AS there FROM links
    UNION ALL SELECT 'tag ' || tag, 'user ' || user_id FROM links
),
flows AS (
    SELECT here, there, 0.85 / count(*) OVER (PARTITION BY here) AS part FROM arcs
    UNION ALL VALUES ('restart', 'restart', 1.0), ('restart', 'tag VTUBER', 0.15)
),
scores(step, node, score) AS (
    SELECT 0, unnest(['restart', 'tag VTUBER']), CAST(1 AS DOUBLE)
    UNION ALL
    SELECT step + 1, there, sum(score * part) FROM scores JOIN flows ON here = node
    WHERE step < 20 GROUP BY step, there
)
SELECT user_id, coalesce(max(score), 0) AS score, bool_or(tag = 'VTUBER') AS uses_word
FROM links LEFT JOIN scores ON step = 20 AND node = 'user ' || user_id GROUP BY user_id
"""
