"""Expected-result SQL (DuckDB dialect) stating what the start-center jobs return.

Each constant is one query over views named after the tables.  Squared
distances are folded left to right, as the Spark jobs do.  Means and squared
errors are computed in two exact passes.
"""

START_CTE = r"""
centers AS (SELECT DISTINCT run_id, dataset, cluster_id, center::DOUBLE[] AS center FROM start_centers),
dims AS (SELECT dataset, max(len(center)) AS dim FROM centers GROUP BY dataset),
marked AS (
  SELECT p.point_id, p.dataset, p.features::DOUBLE[] AS features,
         CASE WHEN p.grp = 'A' THEN 'A' ELSE 'B' END AS grp,
         coalesce(p.features IS NOT NULL AND d.dim IS NOT NULL AND len(p.features) = d.dim
           AND p.grp IS NOT NULL
           AND list_bool_and(list_transform(p.features::DOUBLE[],
                 lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x))), false) AS valid
  FROM labelled_points p LEFT JOIN dims d ON p.dataset = d.dataset
),
pts AS (SELECT point_id, dataset, features, grp FROM marked WHERE valid),
pairs AS (
  SELECT c.run_id, p.point_id, p.grp, p.features, c.cluster_id, c.center,
         list_reduce(list_transform(list_zip(p.features, c.center),
                     lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda s, v: s + v, 0.0::DOUBLE) AS d
  FROM pts p JOIN centers c ON c.dataset = p.dataset
),
assigned AS (
  SELECT run_id, point_id, grp, features, cluster_id, center, d AS sq_dist FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, point_id ORDER BY d, cluster_id) AS rn FROM pairs)
  WHERE rn = 1
),
runs AS (SELECT run_id, first(dataset) AS dataset, count(*)::INTEGER AS k FROM centers GROUP BY run_id),
run_costs AS (
  SELECT r.run_id,
         count(a.point_id)::BIGINT AS n,
         count(a.point_id) FILTER (WHERE a.grp = 'A')::BIGINT AS n_a,
         count(a.point_id) FILTER (WHERE a.grp = 'B')::BIGINT AS n_b,
         avg(a.sq_dist) AS delta,
         coalesce(avg(a.sq_dist) FILTER (WHERE a.grp = 'A'), 0) AS cost_a,
         coalesce(avg(a.sq_dist) FILTER (WHERE a.grp = 'B'), 0) AS cost_b
  FROM runs r LEFT JOIN assigned a ON a.run_id = r.run_id
  GROUP BY r.run_id
),
coords AS (
  SELECT a.run_id, a.cluster_id, a.grp, a.point_id, u.j, u.x
  FROM assigned a, LATERAL (SELECT unnest(generate_series(1, len(a.features))) AS j,
                                   unnest(a.features) AS x) u
),
means AS (
  SELECT run_id, cluster_id, grp, j, avg(x) AS m FROM coords GROUP BY ALL
),
moments AS (
  SELECT c.run_id, c.cluster_id, c.grp,
         count(DISTINCT c.point_id)::BIGINT AS n,
         sum((c.x - m.m) * (c.x - m.m)) AS sse
  FROM coords c JOIN means m USING (run_id, cluster_id, grp, j)
  GROUP BY ALL
),
mean_lists AS (
  SELECT run_id, cluster_id, grp, list(m ORDER BY j) AS mean FROM means GROUP BY ALL
),
comp AS (
  SELECT c.run_id, c.cluster_id, c.center,
         count(a.point_id) FILTER (WHERE a.grp = 'A')::BIGINT AS n_a,
         count(a.point_id) FILTER (WHERE a.grp = 'B')::BIGINT AS n_b
  FROM centers c LEFT JOIN assigned a ON a.run_id = c.run_id AND a.cluster_id = c.cluster_id
  GROUP BY ALL
)
"""

GROUP_TOTALS_SQL = (
    "WITH "
    + START_CTE
    + """
SELECT dataset, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE valid)::BIGINT AS n,
       count(*) FILTER (WHERE valid AND grp = 'A')::BIGINT AS n_a,
       count(*) FILTER (WHERE valid AND grp = 'B')::BIGINT AS n_b
FROM marked GROUP BY dataset
"""
)

ASSIGN_CLUSTERS_SQL = "WITH " + START_CTE + "SELECT run_id, point_id, cluster_id, sq_dist FROM assigned"

STANDARD_OBJECTIVE_SQL = "WITH " + START_CTE + "SELECT run_id, n, delta FROM run_costs"

GROUP_COSTS_SQL = (
    "WITH "
    + START_CTE
    + """
SELECT run_id, 'A' AS grp, n_a AS n, cost_a AS cost FROM run_costs
UNION ALL
SELECT run_id, 'B' AS grp, n_b AS n, cost_b AS cost FROM run_costs
"""
)

FAIR_OBJECTIVE_SQL = "WITH " + START_CTE + "SELECT run_id, greatest(cost_a, cost_b) AS phi FROM run_costs"

CLUSTER_COMPOSITION_SQL = "WITH " + START_CTE + "SELECT run_id, cluster_id, center, n_a, n_b FROM comp"

CLUSTER_MOMENTS_SQL = (
    "WITH "
    + START_CTE
    + """
SELECT m.run_id, m.cluster_id, m.grp, m.n, l.mean, m.sse
FROM moments m JOIN mean_lists l USING (run_id, cluster_id, grp)
"""
)

CLUSTER_COST_BREAKDOWN_SQL = (
    "WITH "
    + START_CTE
    + """
SELECT a.run_id, a.cluster_id, a.grp, count(*)::BIGINT AS n, sum(a.sq_dist) AS total_cost,
       sum(a.sq_dist) / (CASE WHEN a.grp = 'A' THEN r.n_a ELSE r.n_b END) AS share
FROM assigned a JOIN run_costs r USING (run_id)
GROUP BY a.run_id, a.cluster_id, a.grp, r.n_a, r.n_b
"""
)

CLUSTER_REPRESENTATION_SQL = (
    "WITH "
    + START_CTE
    + """
SELECT c.run_id, c.cluster_id, c.n_a, c.n_b,
       CASE WHEN c.n_a + c.n_b > 0 THEN c.n_b / (c.n_a + c.n_b) END AS b_share,
       CASE WHEN c.n_a + c.n_b > 0 AND r.n_a > 0 AND r.n_b > 0 THEN
         least(c.n_a::DOUBLE * r.n_b, c.n_b::DOUBLE * r.n_a)
         / greatest(c.n_a::DOUBLE * r.n_b, c.n_b::DOUBLE * r.n_a) END AS balance
FROM comp c JOIN run_costs r USING (run_id)
"""
)

FAIRNESS_AUDIT_ALL_RUNS_SQL = (
    "WITH "
    + START_CTE
    + """
SELECT r.run_id, r.dataset, r.k, c.n, c.n_a, c.n_b, c.delta, c.cost_a, c.cost_b,
       greatest(c.cost_a, c.cost_b) AS phi,
       CASE WHEN c.cost_a >= c.cost_b THEN 'A' ELSE 'B' END AS worse_grp
FROM runs r JOIN run_costs c USING (run_id)
"""
)

FAIR_UPDATE_CTE = r"""
wide AS (
  SELECT c.run_id, c.cluster_id, c.center,
         ma.n AS n_a, la.mean AS mean_a, ma.sse AS sse_a,
         mb.n AS n_b, lb.mean AS mean_b, mb.sse AS sse_b,
         r.n_a AS NA, r.n_b AS NB
  FROM centers c
  JOIN run_costs r USING (run_id)
  LEFT JOIN moments ma ON ma.run_id = c.run_id AND ma.cluster_id = c.cluster_id AND ma.grp = 'A'
  LEFT JOIN mean_lists la ON la.run_id = c.run_id AND la.cluster_id = c.cluster_id AND la.grp = 'A'
  LEFT JOIN moments mb ON mb.run_id = c.run_id AND mb.cluster_id = c.cluster_id AND mb.grp = 'B'
  LEFT JOIN mean_lists lb ON lb.run_id = c.run_id AND lb.cluster_id = c.cluster_id AND lb.grp = 'B'
),
terms AS (
  SELECT *,
         CASE WHEN n_a > 0 AND n_b > 0 THEN
           sqrt(list_reduce(list_transform(list_zip(mean_a, mean_b),
                lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda s, v: s + v, 0.0::DOUBLE)) END AS l,
         n_a / NA AS a, n_b / NB AS b, sse_a / NA AS fa0, sse_b / NB AS fb0
  FROM wide
),
mixed AS (SELECT * FROM terms WHERE n_a > 0 AND n_b > 0 AND l > 0)
"""

CLUSTER_BISECTION_CTE = r"""
bis AS (
  SELECT run_id, cluster_id, 0 AS t, 0.5::DOUBLE AS g, 0.0::DOUBLE AS x, false AS done FROM mixed
  UNION ALL
  SELECT run_id, cluster_id, t + 1,
         CASE WHEN done OR abs(fa - fb) < 1e-8 THEN g
              WHEN fa > fb THEN g + pow(2.0, -(t + 2)) ELSE g - pow(2.0, -(t + 2)) END,
         CASE WHEN done THEN x ELSE nx END,
         done OR abs(fa - fb) < 1e-8
  FROM (
    SELECT s.*, m.a, m.b, m.l, m.fa0, m.fb0,
           CASE WHEN s.g * m.a + (1 - s.g) * m.b = 0 THEN 0.0
                ELSE (1 - s.g) * m.b * m.l / (s.g * m.a + (1 - s.g) * m.b) END AS nx,
           m.fa0 + m.a * nx * nx AS fa,
           m.fb0 + m.b * (m.l - nx) * (m.l - nx) AS fb
    FROM bis s JOIN mixed m USING (run_id, cluster_id)
    WHERE s.t < 10)
),
solved AS (SELECT run_id, cluster_id, x FROM bis WHERE t = 10)
"""

NEW_CENTERS_CTE = r"""
updated AS (
  SELECT t.run_id, t.cluster_id, t.center AS old,
         CASE WHEN t.n_a > 0 AND t.n_b > 0 AND t.l > 0 THEN
                list_transform(list_zip(t.mean_a, t.mean_b), lambda z: z[1] + (s.x / t.l) * (z[2] - z[1]))
              WHEN t.n_a > 0 THEN t.mean_a
              WHEN t.n_b > 0 THEN t.mean_b
              ELSE t.center END AS center,
         coalesce(t.n_a > 0 AND t.n_b > 0 AND t.l > 0, false) AS mixed
  FROM terms t LEFT JOIN solved s USING (run_id, cluster_id)
)
SELECT run_id, cluster_id, center,
       sqrt(list_reduce(list_transform(list_zip(center, old),
            lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda s, v: s + v, 0.0::DOUBLE)) AS moved,
       mixed
FROM updated
"""

FAIR_CENTER_UPDATE_SQL = (
    "WITH RECURSIVE " + START_CTE + "," + FAIR_UPDATE_CTE + "," + CLUSTER_BISECTION_CTE + "," + NEW_CENTERS_CTE
)

GLOBAL_BISECTION_CTE = r"""
run_f AS (
  SELECT run_id, sum(coalesce(fa0, 0)) AS fa_all, sum(coalesce(fb0, 0)) AS fb_all FROM terms GROUP BY run_id
),
gbis AS (
  SELECT run_id, 0 AS t, 0.5::DOUBLE AS g, false AS done FROM (SELECT DISTINCT run_id FROM mixed)
  UNION ALL
  SELECT run_id, t + 1,
         CASE WHEN done OR abs(fa - fb) < 1e-8 THEN g
              WHEN fa > fb THEN g + pow(2.0, -(t + 2)) ELSE g - pow(2.0, -(t + 2)) END,
         done OR abs(fa - fb) < 1e-8
  FROM (
    SELECT s.run_id, s.t, s.g, s.done,
           any_value(f.fa_all) + sum(m.a * xx * xx) AS fa,
           any_value(f.fb_all) + sum(m.b * (m.l - xx) * (m.l - xx)) AS fb
    FROM gbis s JOIN run_f f USING (run_id)
    JOIN (SELECT *, 0 AS dummy FROM mixed) m USING (run_id),
    LATERAL (SELECT CASE WHEN s.g * m.a + (1 - s.g) * m.b = 0 THEN 0.0
                      ELSE (1 - s.g) * m.b * m.l / (s.g * m.a + (1 - s.g) * m.b) END AS xx)
    WHERE s.t < 10
    GROUP BY s.run_id, s.t, s.g, s.done)
),
last_g AS (
  -- the weight used by the last evaluated step: the step that balanced, or step 10
  SELECT run_id, min(t) FILTER (WHERE done) AS t_done FROM gbis GROUP BY run_id
),
used AS (
  SELECT b.run_id, b.g FROM gbis b JOIN last_g l USING (run_id)
  WHERE b.t = coalesce(l.t_done - 1, 9)
),
solved AS (
  SELECT m.run_id, m.cluster_id,
         CASE WHEN u.g * m.a + (1 - u.g) * m.b = 0 THEN 0.0
              ELSE (1 - u.g) * m.b * m.l / (u.g * m.a + (1 - u.g) * m.b) END AS x
  FROM mixed m JOIN used u USING (run_id)
)
"""

FAIR_CENTER_UPDATE_GLOBAL_SQL = (
    "WITH RECURSIVE " + START_CTE + "," + FAIR_UPDATE_CTE + "," + GLOBAL_BISECTION_CTE + "," + NEW_CENTERS_CTE
)
