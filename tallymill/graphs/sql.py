"""What the graph queries return, in DuckDB SQL. The tests compare the two."""

GRAPH = """edges AS (
    SELECT DISTINCT least(src, dst) AS v1, greatest(src, dst) AS v2 FROM graph_edges WHERE src != dst
),
arcs AS (SELECT v1 AS vertex, v2 AS neighbour FROM edges UNION ALL SELECT v2, v1 FROM edges),
degrees AS (SELECT vertex, count(*) AS degree FROM arcs GROUP BY vertex)"""

TRIANGLES_BY_ID = f"""{GRAPH}, triangles AS (
    SELECT ab.v1 AS a, ab.v2 AS b, bc.v2 AS c
    FROM edges AS ab JOIN edges AS bc ON bc.v1 = ab.v2 JOIN edges AS ac ON ac.v1 = ab.v1 AND ac.v2 = bc.v2
)"""

ALL_TRIANGLES = f"""
WITH {TRIANGLES_BY_ID}, corners AS (SELECT *, unnest([a, b, c]) AS vertex FROM triangles), apexes AS (
    SELECT a, b, c, first(vertex ORDER BY degree, vertex) AS apex FROM corners JOIN degrees USING (vertex) GROUP BY ALL
)
SELECT apex, if(apex = a, b, a) AS lo, if(apex = c, b, c) AS hi FROM apexes
"""

EDGE_DEGREES = f"""
WITH {GRAPH}
SELECT v1, a.degree AS degree1, v2, b.degree AS degree2
FROM edges JOIN degrees AS a ON a.vertex = v1 JOIN degrees AS b ON b.vertex = v2
"""

TRIADS = f"""
WITH {GRAPH}, later AS (
    SELECT arcs.* FROM arcs JOIN degrees AS a ON a.vertex = arcs.vertex JOIN degrees AS b ON b.vertex = neighbour
    WHERE (a.degree, a.vertex) < (b.degree, b.vertex)
)
SELECT x.vertex AS apex, x.neighbour AS lo, y.neighbour AS hi, v1 IS NOT NULL AS is_closed
FROM later AS x JOIN later AS y ON x.vertex = y.vertex AND x.neighbour < y.neighbour
LEFT JOIN edges ON v1 = x.neighbour AND v2 = y.neighbour
"""

CLUSTERING_COEFFICIENTS = f"""
WITH {TRIANGLES_BY_ID}, corners AS (SELECT unnest([a, b, c]) AS corner FROM triangles)
SELECT vertex, degree, count(corner) AS n_triangles,
       CASE WHEN degree > 1 THEN count(corner) / (degree * (degree - 1) / 2) ELSE 0 END AS coefficient
FROM degrees LEFT JOIN corners ON corner = vertex GROUP BY vertex, degree
"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {GRAPH}, labels(vertex, component) USING KEY (vertex) AS (
    SELECT vertex, vertex FROM degrees
    UNION ALL
    SELECT neighbour, min(changed.component)
    FROM labels AS changed JOIN arcs USING (vertex) JOIN recurring.labels AS known ON known.vertex = neighbour
    WHERE changed.component < known.component GROUP BY neighbour
)
SELECT vertex, component, count(*) OVER (PARTITION BY component) AS component_size FROM labels
"""

HOP_DISTANCES = f"""
WITH RECURSIVE {GRAPH}, reached(vertex, hops, previous_vertex) USING KEY (vertex) AS (
    (SELECT vertex, 0, NULL::BIGINT FROM degrees ORDER BY degree DESC, vertex LIMIT 1)
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(vertex) FROM reached JOIN arcs USING (vertex)
    WHERE neighbour NOT IN (SELECT vertex FROM recurring.reached) GROUP BY neighbour
)
SELECT vertex, hops, previous_vertex FROM degrees LEFT JOIN reached USING (vertex)
"""

VERTEX_RANKS = f"""
WITH RECURSIVE {GRAPH}, total AS (SELECT count(*) AS n FROM degrees), scores AS (
    SELECT 0 AS iteration, vertex, 1 / (SELECT n FROM total) AS score FROM degrees
    UNION ALL
    SELECT iteration + 1, neighbour, 0.15::DOUBLE / (SELECT n FROM total) + 0.85::DOUBLE * sum(score / degree)
    FROM scores JOIN degrees USING (vertex) JOIN arcs USING (vertex)
    WHERE iteration < 10 GROUP BY iteration, neighbour
)
SELECT vertex, score FROM scores WHERE iteration = 10
"""

FIVE_CORE = f"""
WITH RECURSIVE {GRAPH}, kept(vertex, core_degree) USING KEY (vertex) AS (
    SELECT vertex, degree FROM degrees
    UNION ALL
    SELECT neighbour, known.core_degree - count(*)
    FROM kept AS leaving JOIN arcs USING (vertex) JOIN recurring.kept AS known ON known.vertex = neighbour
    WHERE leaving.core_degree < 5 AND known.core_degree >= 5 GROUP BY neighbour, known.core_degree
)
SELECT vertex, degree, core_degree FROM degrees JOIN kept USING (vertex) WHERE core_degree >= 5
"""

TWO_TRIANGLE_TRUSS = f"""
WITH RECURSIVE {TRIANGLES_BY_ID}, passes AS (
    SELECT a, b, c, unnest([a, a, b]) AS v1, unnest([b, c, c]) AS v2, false AS is_stable FROM triangles
    UNION ALL
    SELECT a, b, c, v1, v2, min(support) OVER () >= 2
    FROM (SELECT *, count(*) OVER (PARTITION BY v1, v2) AS support FROM passes WHERE NOT is_stable)
    QUALIFY min(support) OVER (PARTITION BY a, b, c) >= 2
)
SELECT v1, v2, count(*) AS n_triangles FROM passes WHERE is_stable GROUP BY v1, v2
"""
