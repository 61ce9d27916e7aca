"""DuckDB reference SQL for the queries in ``folders``."""

PATH_EXPLODE = r"""
SELECT id, CAST(position AS INT) AS position,
       CASE WHEN regexp_full_match(piece, '\d+') THEN TRY_CAST(piece AS BIGINT) END AS ancestor_id
FROM (SELECT id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS position
      FROM (SELECT id, string_split(trim(location, '/'), '/') AS pieces FROM bi_collections))
"""

# Excludes data_ts, which is the run timestamp.
COLLECTION_PATHS = f"""
SELECT own.id,
       CASE WHEN count(ancestor_id) > 0
            THEN list_append(list(ancestor.name ORDER BY position), own.name) END AS parents
FROM ({PATH_EXPLODE}) p
JOIN bi_collections own ON own.id = p.id
LEFT JOIN bi_collections ancestor ON ancestor.id = p.ancestor_id
GROUP BY own.id, own.name
"""

COLLECTION_SUBTREE_SIZES = f"""
WITH pieces AS (
    SELECT *, max(position) OVER (PARTITION BY id) - position + 1 AS steps FROM ({PATH_EXPLODE})),
below AS (
    SELECT ancestor_id, min(steps) AS distance FROM pieces WHERE ancestor_id != id
    GROUP BY id, ancestor_id)
SELECT id, count(distance) AS descendant_count, count(*) FILTER (distance = 1) AS child_count,
       coalesce(max(distance), 0) AS height
FROM bi_collections LEFT JOIN below ON ancestor_id = id GROUP BY id
"""

COLLECTION_PATH_REPAIR = f"""
WITH RECURSIVE parents AS (
    SELECT id, ancestor_id AS parent FROM ({PATH_EXPLODE})
    QUALIFY position = max(position) OVER (PARTITION BY id)),
reached AS (
    SELECT id, if(parent IS NULL, '/', NULL) AS path, if(parent IS NULL, id, NULL) AS root_id,
           if(parent IS NULL, 0, NULL) AS depth
    FROM parents WHERE parent IS NULL OR parent NOT IN (SELECT id FROM parents)
    UNION ALL
    SELECT p.id, r.path || r.id || '/', r.root_id, r.depth + 1
    FROM parents p JOIN reached r ON p.parent = r.id)
SELECT c.id,
       CASE WHEN r.id IS NULL THEN 'cycle' WHEN path IS NULL THEN 'orphan'
            WHEN path = location THEN 'ok' ELSE 'stale' END AS status,
       path AS true_location, root_id, depth
FROM bi_collections c LEFT JOIN reached r ON r.id = c.id
"""

SLUG_URL = """
SELECT id, 'https://bi.example/collection/' || id || '-'
           || lower(regexp_replace(name, '[^a-zA-Z0-9]', '-', 'g')) AS url
FROM bi_collections
"""
