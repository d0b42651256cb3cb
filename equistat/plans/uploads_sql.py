"""Expected-result SQL (DuckDB dialect) for the upload validation and export jobs."""

# Unicode white space as a Python-style strip() removes it (RE2 class body).
WHITE_SPACE = r"\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

LINES_CTE = r"""
trimmed AS (
  SELECT line_id, file_name, line_no, line,
         regexp_replace(line, '^[__WS__]+|[__WS__]+$', '', 'g') AS t
  FROM point_files
),
split AS (
  SELECT *, string_split(t, ',') AS fields FROM trimmed
),
fielded AS (
  SELECT *, len(fields) - 1 AS n_coords,
         list_transform(list_slice(fields, 1, len(fields) - 1),
                        lambda c: regexp_replace(c, '^[__WS__]+|[__WS__]+$', '', 'g')) AS coords,
         fields[len(fields)] AS label
  FROM split
),
judged AS (
  SELECT *,
         t <> '' AND n_coords >= 1 AND label <> ''
         AND list_bool_and(list_transform(coords,
               lambda c: regexp_full_match(c, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         AND NOT isinf(TRY_CAST(c AS DOUBLE)))) AS otherwise_good
  FROM fielded
),
counts AS (
  SELECT file_name, n_coords, count(*) AS c FROM judged WHERE otherwise_good GROUP BY ALL
),
dims AS (
  SELECT file_name, n_coords::INTEGER AS dim FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY c DESC, n_coords ASC) AS r FROM counts)
  WHERE r = 1
),
good AS (
  SELECT j.line_id, j.file_name, j.line_no,
         list_transform(j.coords, lambda c: CAST(c AS DOUBLE)) AS features,
         CASE WHEN j.label = 'A' THEN 'A' ELSE 'B' END AS grp
  FROM judged j JOIN dims d ON d.file_name = j.file_name
  WHERE j.otherwise_good AND j.n_coords = d.dim
)
""".replace("__WS__", WHITE_SPACE)

REJECTED_POINT_LINES_SQL = (
    "WITH "
    + LINES_CTE
    + r""",
classed AS (
  SELECT j.*,
         list_transform(j.coords, lambda c: CASE
             WHEN c = '' THEN 2
             WHEN regexp_full_match(c, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 0
             WHEN regexp_full_match(c, '(?i)[+-]?(nan|inf|infinity)') THEN 1
             ELSE 3 END) AS classes,
         list_bool_and(list_transform(j.coords, lambda c:
             regexp_full_match(c, '[A-Za-z_][A-Za-z0-9_ ]*')
             AND NOT regexp_full_match(c, '(?i)[+-]?(nan|inf|infinity)'))) AS header_like
  FROM judged j
),
reasoned AS (
  SELECT c.line_id, c.file_name, c.line_no, c.line,
         CASE WHEN c.t = '' THEN 'blank'
              WHEN c.n_coords < 1 THEN 'no_coordinates'
              WHEN c.header_like THEN 'header'
              WHEN list_max(c.classes) = 3 THEN 'bad_number'
              WHEN list_max(c.classes) = 2 THEN 'empty_coordinate'
              WHEN list_max(c.classes) = 1 THEN 'not_finite'
              WHEN NOT list_bool_and(list_transform(c.coords, lambda x: NOT isinf(TRY_CAST(x AS DOUBLE))))
                THEN 'not_finite'
              WHEN c.label = '' THEN 'empty_label'
              WHEN d.dim IS NULL OR c.n_coords <> d.dim THEN 'wrong_dim'
         END AS reason
  FROM classed c LEFT JOIN dims d ON d.file_name = c.file_name
)
SELECT line_id, file_name, line_no, line, reason FROM reasoned WHERE reason IS NOT NULL
"""
)

LOAD_POINT_FILES_SQL = "WITH " + LINES_CTE + "SELECT line_id, file_name, line_no, features, grp FROM good"

POINT_FILE_REPORT_SQL = (
    "WITH "
    + LINES_CTE
    + """
SELECT j.file_name, count(*)::BIGINT AS n_lines,
       count(g.line_id)::BIGINT AS n_good,
       (count(*) - count(g.line_id))::BIGINT AS n_bad,
       any_value(d.dim) AS dim,
       count(g.line_id) FILTER (WHERE g.grp = 'A')::BIGINT AS n_a,
       count(g.line_id) FILTER (WHERE g.grp = 'B')::BIGINT AS n_b
FROM judged j
LEFT JOIN good g ON g.line_id = j.line_id
LEFT JOIN dims d ON d.file_name = j.file_name
GROUP BY j.file_name
"""
)

EXPORT_POINTS_TEXT_SQL = r"""
WITH centers AS (SELECT DISTINCT run_id, dataset, cluster_id, center FROM start_centers),
dims AS (SELECT dataset, max(len(center)) AS dim FROM centers GROUP BY dataset),
pts AS (
  SELECT p.point_id, p.dataset, p.features::DOUBLE[] AS features,
         CASE WHEN p.grp = 'A' THEN 'A' ELSE 'B' END AS grp
  FROM labelled_points p JOIN dims d ON p.dataset = d.dataset
  WHERE p.features IS NOT NULL AND len(p.features) = d.dim AND p.grp IS NOT NULL
    AND list_bool_and(list_transform(p.features::DOUBLE[],
          lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
)
SELECT point_id, dataset,
       array_to_string(list_transform(features, lambda x: printf('%.4f', x)), ',') || ',' || grp AS line
FROM pts
"""
