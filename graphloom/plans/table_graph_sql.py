"""Plain SQL statements of the table-graph queries that SQL can state directly.

Each constant computes the same rows as the DataFrame query of the same name
in ``table_graphs`` (or ``change_jobs``), written against views named after
the stored tables (``links``, ``nodes``, ``groupings``, ``graph_catalog``,
``link_changes``). They serve as an independent statement of each result:
the tests run them in DuckDB over small tables and compare with the Spark
jobs. Derived inputs are spelled out as common table expressions.
"""

from __future__ import annotations

# Usable edge observations: dst present, weight null (read as 1.0) or finite and positive.
VALID_LINKS_SQL = """
SELECT DISTINCT graph_id, src, dst, coalesce(weight, 1.0) AS weight, observed_at
FROM links
WHERE dst IS NOT NULL AND (weight IS NULL OR (isfinite(weight) AND weight > 0))
"""

QUARANTINED_LINKS_SQL = """
SELECT DISTINCT graph_id, src, dst, weight, observed_at,
       CASE WHEN dst IS NULL THEN 'null_dst'
            WHEN isnan(weight) THEN 'nan_weight'
            ELSE 'negative_weight' END AS reason
FROM links
WHERE dst IS NULL OR isnan(weight) OR weight < 0
"""

MERGED_EDGES_SQL = f"""
WITH valid AS ({VALID_LINKS_SQL})
SELECT graph_id, src, dst, sum(weight) AS weight FROM valid GROUP BY graph_id, src, dst
"""

LOOP_FREE_EDGES_SQL = f"""
WITH merged AS ({MERGED_EDGES_SQL})
SELECT graph_id, src, dst, weight FROM merged WHERE src <> dst
"""

VERTEX_OUT_WEIGHT_SQL = f"""
WITH lf AS ({LOOP_FREE_EDGES_SQL})
SELECT graph_id, src AS node_id, sum(weight) AS out_weight FROM lf GROUP BY graph_id, src
"""

NORMALIZED_EDGES_SQL = f"""
WITH lf AS ({LOOP_FREE_EDGES_SQL})
SELECT graph_id, src, dst, weight / sum(weight) OVER (PARTITION BY graph_id, src) AS prob FROM lf
"""

SYMMETRIC_EDGES_SQL = f"""
WITH valid AS ({VALID_LINKS_SQL})
SELECT graph_id, src AS node_id, dst AS neighbor FROM valid
UNION ALL
SELECT graph_id, dst AS node_id, src AS neighbor FROM valid
"""

# Vertices: declared nodes and all ends of usable edges; the name of the latest
# declaration (smaller name on ties, nulls last), else the id in decimal.
GRAPH_VERTICES_SQL = f"""
WITH valid AS ({VALID_LINKS_SQL}),
ends AS (
    SELECT graph_id, node_id FROM nodes
    UNION SELECT graph_id, src FROM valid
    UNION SELECT graph_id, dst FROM valid
),
latest AS (
    SELECT graph_id, node_id, name FROM nodes
    QUALIFY row_number() OVER (
        PARTITION BY graph_id, node_id ORDER BY added_at DESC, name ASC NULLS LAST) = 1
)
SELECT e.graph_id, e.node_id,
       CASE WHEN l.name IS NULL OR l.name = '' THEN CAST(e.node_id AS VARCHAR) ELSE l.name END AS name,
       l.node_id IS NOT NULL AS declared
FROM ends e LEFT JOIN latest l USING (graph_id, node_id)
"""

DANGLING_VERTICES_SQL = f"""
WITH v AS ({GRAPH_VERTICES_SQL}), lf AS ({LOOP_FREE_EDGES_SQL})
SELECT graph_id, node_id FROM v
WHERE NOT EXISTS (SELECT 1 FROM lf WHERE lf.graph_id = v.graph_id AND lf.src = v.node_id)
"""

GRAPH_PARAMETERS_SQL = f"""
WITH v AS ({GRAPH_VERTICES_SQL}),
g AS (SELECT graph_id, count(*) AS n_vertices FROM v GROUP BY graph_id),
p AS (
    SELECT g.graph_id,
           coalesce(c.tele, 0.15) AS tele,
           coalesce(c.err_factor, 20.0) AS err_factor,
           CAST(coalesce(c.label_rounds, 5) AS INTEGER) AS label_rounds,
           g.n_vertices
    FROM g LEFT JOIN graph_catalog c USING (graph_id)
)
SELECT *, (tele > 0 AND tele < 1 AND err_factor > 0 AND label_rounds > 0) AS valid FROM p
"""

GRAPH_SUMMARY_SQL = f"""
WITH v AS ({GRAPH_VERTICES_SQL}),
valid AS ({VALID_LINKS_SQL}),
merged AS ({MERGED_EDGES_SQL}),
dang AS ({DANGLING_VERTICES_SQL}),
bad AS ({QUARANTINED_LINKS_SQL}),
touched AS (SELECT graph_id, src AS node_id FROM merged UNION SELECT graph_id, dst FROM merged),
vs AS (
    SELECT graph_id, count(*) AS vertices, count(*) FILTER (WHERE NOT declared) AS undeclared,
           count(*) FILTER (WHERE NOT EXISTS (
               SELECT 1 FROM touched t WHERE t.graph_id = v.graph_id AND t.node_id = v.node_id)) AS isolated
    FROM v GROUP BY graph_id
)
SELECT vs.graph_id, vs.vertices,
       coalesce((SELECT count(*) FROM valid x WHERE x.graph_id = vs.graph_id), 0) AS edge_rows,
       coalesce((SELECT count(*) FROM merged x WHERE x.graph_id = vs.graph_id), 0) AS edges,
       coalesce((SELECT count(*) FROM merged x WHERE x.graph_id = vs.graph_id AND x.src = x.dst), 0) AS self_loops,
       coalesce((SELECT count(*) FROM dang x WHERE x.graph_id = vs.graph_id), 0) AS dangling,
       vs.isolated,
       coalesce((SELECT count(*) FROM bad x WHERE x.graph_id = vs.graph_id), 0) AS invalid_rows,
       vs.undeclared
FROM vs
"""

LABEL_VOTES_SQL = f"""
WITH sym AS ({SYMMETRIC_EDGES_SQL})
SELECT graph_id, node_id, neighbor AS label, count(*) AS votes FROM sym GROUP BY graph_id, node_id, neighbor
"""

# A reference partition: non-null groups, a vertex listed twice takes its smallest group.
REFERENCE_PARTITION_SQL = """
SELECT graph_id, scheme, node_id, min(group_id) AS group_id
FROM groupings WHERE group_id IS NOT NULL
GROUP BY graph_id, scheme, node_id
"""

COMMUNITY_MEMBERS_SQL = f"""
WITH part AS ({REFERENCE_PARTITION_SQL})
SELECT graph_id, scheme, group_id, list_sort(list(node_id)) AS members, count(*) AS size
FROM part GROUP BY graph_id, scheme, group_id
"""

COMMUNITY_DEGREES_SQL = f"""
WITH part AS ({REFERENCE_PARTITION_SQL}),
valid AS ({VALID_LINKS_SQL}),
nb AS (
    SELECT DISTINCT graph_id, src AS u, dst AS v FROM valid
    UNION SELECT graph_id, dst, src FROM valid
),
deg AS (SELECT graph_id, u, count(*) AS d FROM nb GROUP BY graph_id, u),
inner_pairs AS (
    SELECT a.graph_id, a.scheme, a.group_id, count(*) AS pairs
    FROM nb JOIN part a ON a.graph_id = nb.graph_id AND a.node_id = nb.u
            JOIN part b ON b.graph_id = nb.graph_id AND b.node_id = nb.v
                       AND b.scheme = a.scheme AND b.group_id = a.group_id
    GROUP BY a.graph_id, a.scheme, a.group_id
)
SELECT p.graph_id, p.scheme, p.group_id, CAST(coalesce(sum(deg.d), 0) AS BIGINT) AS degree,
       coalesce(any_value(i.pairs), 0) / 2.0 AS inner
FROM part p
LEFT JOIN deg ON deg.graph_id = p.graph_id AND deg.u = p.node_id
LEFT JOIN inner_pairs i ON i.graph_id = p.graph_id AND i.scheme = p.scheme AND i.group_id = p.group_id
GROUP BY p.graph_id, p.scheme, p.group_id
"""

MODULARITY_SQL = f"""
WITH cd AS ({COMMUNITY_DEGREES_SQL}),
valid AS ({VALID_LINKS_SQL}),
m AS (SELECT graph_id, count(*) AS m FROM valid GROUP BY graph_id)
SELECT cd.graph_id, cd.scheme, count(*) AS groups,
       sum(cd.inner / m.m - power(cd.degree / (2.0 * m.m), 2)) AS modularity
FROM cd JOIN m USING (graph_id)
WHERE m.m > 0
GROUP BY cd.graph_id, cd.scheme
"""

CATEGORY_CODES_SQL = f"""
WITH part AS ({REFERENCE_PARTITION_SQL}),
v AS ({GRAPH_VERTICES_SQL}),
schemes AS (SELECT DISTINCT graph_id, scheme FROM groupings),
codes AS (
    SELECT graph_id, scheme, group_id,
           CAST(dense_rank() OVER (PARTITION BY graph_id, scheme ORDER BY group_id) - 1 AS INTEGER) AS code
    FROM (SELECT DISTINCT graph_id, scheme, group_id FROM part)
)
SELECT s.graph_id, s.scheme, v.node_id, coalesce(c.code, -1) AS code
FROM schemes s JOIN v USING (graph_id)
LEFT JOIN part p ON p.graph_id = s.graph_id AND p.scheme = s.scheme AND p.node_id = v.node_id
LEFT JOIN codes c ON c.graph_id = s.graph_id AND c.scheme = s.scheme AND c.group_id = p.group_id
"""

DUPLICATE_DECLARATIONS_SQL = """
SELECT graph_id, node_id, count(*) AS declarations,
       coalesce(list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)), []) AS names
FROM (SELECT DISTINCT * FROM nodes)
GROUP BY graph_id, node_id
HAVING count(*) >= 2
"""

GROUPING_CONFLICTS_SQL = """
SELECT graph_id, scheme, node_id,
       coalesce(list_sort(list(DISTINCT group_id) FILTER (WHERE group_id IS NOT NULL)), []) AS groups,
       bool_or(group_id IS NULL) AS has_null
FROM (SELECT DISTINCT * FROM groupings)
GROUP BY graph_id, scheme, node_id
HAVING bool_or(group_id IS NULL) OR count(DISTINCT group_id) >= 2
"""

# One row per change id, op normalised; valid changes are deletes and upserts
# with a finite, non-negative weight.
CHANGES_SQL = """
SELECT DISTINCT change_id, graph_id, src, dst, weight, lower(trim(op)) AS op, event_time, ingest_time
FROM link_changes
"""

QUARANTINED_CHANGES_SQL = f"""
WITH c AS ({CHANGES_SQL})
SELECT change_id, graph_id,
       CASE WHEN op NOT IN ('upsert', 'delete') THEN 'unknown_op' ELSE 'bad_weight' END AS reason
FROM c
WHERE NOT (op = 'delete' OR (op = 'upsert' AND weight IS NOT NULL AND isfinite(weight) AND weight >= 0))
"""

EDGE_SNAPSHOT_UPSERT_SQL = f"""
WITH c AS ({CHANGES_SQL}),
ok AS (
    SELECT * FROM c
    WHERE op = 'delete' OR (op = 'upsert' AND weight IS NOT NULL AND isfinite(weight) AND weight >= 0)
),
last AS (
    SELECT * FROM ok
    QUALIFY row_number() OVER (
        PARTITION BY graph_id, src, dst ORDER BY event_time DESC, ingest_time DESC, change_id DESC) = 1
),
merged AS ({MERGED_EDGES_SQL})
SELECT graph_id, src, dst, weight FROM merged
WHERE NOT EXISTS (
    SELECT 1 FROM last l WHERE l.graph_id = merged.graph_id AND l.src = merged.src AND l.dst = merged.dst)
UNION ALL
SELECT graph_id, src, dst, weight FROM last WHERE op = 'upsert' AND weight > 0
"""

CHANGE_LATENESS_SQL = """
WITH c AS (SELECT DISTINCT change_id, graph_id, event_time, ingest_time FROM link_changes),
d AS (
    SELECT graph_id, CAST(event_time AS DATE) AS day,
           epoch_us(ingest_time) - epoch_us(event_time) AS delay_us
    FROM c
)
SELECT graph_id, day, count(*) AS changes,
       count(*) FILTER (WHERE delay_us > 3600000000) AS late,
       CAST(floor(max(delay_us) / 1000000.0) AS BIGINT) AS max_delay_s
FROM d GROUP BY graph_id, day
"""
