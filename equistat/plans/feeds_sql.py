"""Expected-result SQL (DuckDB dialect) stating what the feed jobs return.

Each constant is one query over views named after the tables; the tests run
it next to the Spark job and compare rows.  Residues use ``((x % m) + m) % m``
because DuckDB's ``%`` keeps the sign of the dividend.
"""

GOOD_ITEMS_CTE = r"""
stripped AS (
  SELECT seq, port, batch_no, value,
         regexp_replace(value, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS s
  FROM item_feed
),
parsed AS (
  SELECT seq, port, batch_no, value,
         CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS item
  FROM stripped
),
good AS (SELECT seq, port, batch_no, item FROM parsed WHERE item IS NOT NULL),
freq AS (SELECT port, item, count(*)::BIGINT AS freq FROM good GROUP BY port, item)
"""

SPEC_HASH_CTE = r"""
cm_hash AS (
  SELECT f.port, f.item, f.freq, s.spec_id, s.row_id, s.depth,
         ((((s.cm_a * (((f.item % s.prime) + s.prime) % s.prime) + s.cm_b) % s.prime) % s.width))::INTEGER AS bucket
  FROM freq f, sketch_specs s
),
cs_hash AS (
  SELECT f.port, f.item, f.freq, s.spec_id, s.row_id, s.depth,
         ((((s.cs_a * (((f.item % s.prime) + s.prime) % s.prime) + s.cs_b) % s.prime) % s.width))::INTEGER AS bucket,
         CASE WHEN (((s.sign_a * (((f.item % s.prime) + s.prime) % s.prime) + s.sign_b) % s.prime) % 2) = 0
              THEN 1 ELSE -1 END AS sign
  FROM freq f, sketch_specs s
),
cm_cells AS (
  SELECT port, spec_id, row_id, bucket, sum(freq)::BIGINT AS counter
  FROM cm_hash GROUP BY ALL
),
cs_cells AS (
  SELECT port, spec_id, row_id, bucket, sum(sign * freq)::BIGINT AS counter
  FROM cs_hash GROUP BY ALL
),
cm_est AS (
  SELECT h.port, h.spec_id, h.item, min(coalesce(c.counter, 0))::BIGINT AS est_cm
  FROM cm_hash h LEFT JOIN cm_cells c USING (port, spec_id, row_id, bucket)
  GROUP BY ALL
),
cs_est AS (
  SELECT h.port, h.spec_id, h.item,
         median((h.sign * coalesce(c.counter, 0))::DOUBLE) AS est_cs
  FROM cs_hash h LEFT JOIN cs_cells c USING (port, spec_id, row_id, bucket)
  GROUP BY ALL
),
hitters AS (
  SELECT port, item, freq FROM (
    SELECT *, rank() OVER (PARTITION BY port ORDER BY freq DESC) AS rk FROM freq)
  WHERE rk <= 10
)
"""

PARSE_ITEM_FEED_SQL = "WITH " + GOOD_ITEMS_CTE + "SELECT seq, port, batch_no, item FROM good"

REJECTED_FEED_VALUES_SQL = (
    "WITH " + GOOD_ITEMS_CTE + "SELECT seq, port, batch_no, value FROM parsed WHERE item IS NULL"
)

ITEM_FREQUENCIES_SQL = "WITH " + GOOD_ITEMS_CTE + "SELECT port, item, freq FROM freq"

STREAM_TOTALS_SQL = (
    "WITH "
    + GOOD_ITEMS_CTE
    + """
SELECT port, count(*)::BIGINT AS n_rows, count(item)::BIGINT AS n_items,
       count(DISTINCT item)::BIGINT AS n_distinct
FROM parsed GROUP BY port
"""
)

HEAVY_HITTERS_SQL = (
    "WITH "
    + GOOD_ITEMS_CTE
    + """
SELECT port, item, freq FROM (
  SELECT *, rank() OVER (PARTITION BY port ORDER BY freq DESC) AS rk FROM freq)
WHERE rk <= 10
"""
)

COUNT_MIN_SKETCH_SQL = (
    "WITH " + GOOD_ITEMS_CTE + "," + SPEC_HASH_CTE + "SELECT * FROM cm_cells WHERE counter <> 0"
)

COUNT_SKETCH_SQL = (
    "WITH " + GOOD_ITEMS_CTE + "," + SPEC_HASH_CTE + "SELECT * FROM cs_cells WHERE counter <> 0"
)

COUNT_MIN_ESTIMATES_SQL = "WITH " + GOOD_ITEMS_CTE + "," + SPEC_HASH_CTE + "SELECT * FROM cm_est"

COUNT_SKETCH_ESTIMATES_SQL = "WITH " + GOOD_ITEMS_CTE + "," + SPEC_HASH_CTE + "SELECT * FROM cs_est"

TOP_K_LISTING_SQL = (
    "WITH "
    + GOOD_ITEMS_CTE
    + ","
    + SPEC_HASH_CTE
    + """
SELECT l.port, l.rank::INTEGER AS rank, l.item, l.freq, e.est_cm
FROM (SELECT port, item, freq,
             row_number() OVER (PARTITION BY port ORDER BY freq DESC, item ASC) AS rank
      FROM freq) l
JOIN cm_est e ON e.port = l.port AND e.item = l.item AND e.spec_id = 3
WHERE l.rank <= 10
"""
)

SKETCH_ACCURACY_SQL = (
    "WITH "
    + GOOD_ITEMS_CTE
    + ","
    + SPEC_HASH_CTE
    + """
SELECT h.port, m.spec_id, count(*)::BIGINT AS n_hitters,
       coalesce(avg(abs(h.freq - m.est_cm) / h.freq), 0) AS avg_err_cm,
       coalesce(avg(abs(h.freq - s.est_cs) / h.freq), 0) AS avg_err_cs
FROM hitters h
JOIN cm_est m ON m.port = h.port AND m.item = h.item
JOIN cs_est s ON s.port = h.port AND s.item = h.item AND s.spec_id = m.spec_id
GROUP BY h.port, m.spec_id
"""
)

SKETCH_MEMORY_VS_ERROR_SQL = (
    "WITH "
    + GOOD_ITEMS_CTE
    + ","
    + SPEC_HASH_CTE
    + """
SELECT s.spec_id, s.depth, s.width, s.depth::BIGINT * s.width AS cells,
       (SELECT count(*) FROM cm_cells c WHERE c.spec_id = s.spec_id AND counter <> 0) AS used_cm,
       (SELECT count(*) FROM cs_cells c WHERE c.spec_id = s.spec_id AND counter <> 0) AS used_cs,
       count(h.item) AS n_hitters,
       coalesce(avg(abs(h.freq - m.est_cm) / h.freq), 0) AS avg_err_cm,
       coalesce(avg(abs(h.freq - e.est_cs) / h.freq), 0) AS avg_err_cs
FROM (SELECT DISTINCT spec_id, depth, width FROM sketch_specs) s
LEFT JOIN hitters h ON true
LEFT JOIN cm_est m ON m.port = h.port AND m.item = h.item AND m.spec_id = s.spec_id
LEFT JOIN cs_est e ON e.port = h.port AND e.item = h.item AND e.spec_id = s.spec_id
GROUP BY s.spec_id, s.depth, s.width
"""
)

SKETCH_ERROR_BY_ITEM_SQL = (
    "WITH "
    + GOOD_ITEMS_CTE
    + ","
    + SPEC_HASH_CTE
    + """
SELECT f.port, m.spec_id, f.item, f.freq, m.est_cm, s.est_cs,
       abs(f.freq - m.est_cm) / f.freq AS err_cm,
       abs(f.freq - s.est_cs) / f.freq AS err_cs
FROM freq f
JOIN cm_est m ON m.port = f.port AND m.item = f.item
JOIN cs_est s ON s.port = f.port AND s.item = f.item AND s.spec_id = m.spec_id
"""
)

MERGE_PORT_SKETCHES_SQL = (
    "WITH "
    + GOOD_ITEMS_CTE
    + ","
    + SPEC_HASH_CTE
    + """
SELECT spec_id, row_id, bucket, sum(counter)::BIGINT AS counter
FROM cm_cells GROUP BY ALL HAVING sum(counter) <> 0
"""
)

HEAVY_HITTERS_ALL_PORTS_SQL = (
    "WITH "
    + GOOD_ITEMS_CTE
    + ","
    + SPEC_HASH_CTE
    + """,
overall AS (SELECT item, sum(freq)::BIGINT AS freq FROM freq GROUP BY item),
top AS (SELECT item, freq FROM (
          SELECT *, rank() OVER (ORDER BY freq DESC) AS rk FROM overall) WHERE rk <= 10),
merged AS (SELECT spec_id, row_id, bucket, sum(counter) AS counter FROM cm_cells
           WHERE spec_id = 3 GROUP BY ALL),
top_hash AS (
  SELECT t.item, t.freq, s.row_id,
         ((((s.cm_a * (((t.item % s.prime) + s.prime) % s.prime) + s.cm_b) % s.prime) % s.width))::INTEGER AS bucket
  FROM top t, sketch_specs s WHERE s.spec_id = 3)
SELECT h.item, h.freq, min(coalesce(m.counter, 0))::BIGINT AS est_cm
FROM top_hash h LEFT JOIN merged m ON m.row_id = h.row_id AND m.bucket = h.bucket
GROUP BY h.item, h.freq
"""
)

SKETCH_HEAVY_HITTERS_CM_SQL = (
    "WITH "
    + GOOD_ITEMS_CTE
    + ","
    + SPEC_HASH_CTE
    + """
SELECT port, spec_id, item, est_cm FROM (
  SELECT *, rank() OVER (PARTITION BY port, spec_id ORDER BY est_cm DESC) AS rk FROM cm_est)
WHERE rk <= 10
"""
)

SKETCH_HEAVY_HITTERS_CS_SQL = (
    "WITH "
    + GOOD_ITEMS_CTE
    + ","
    + SPEC_HASH_CTE
    + """
SELECT port, spec_id, item, est_cs FROM (
  SELECT *, rank() OVER (PARTITION BY port, spec_id ORDER BY est_cs DESC) AS rk FROM cs_est)
WHERE rk <= 10
"""
)

SKETCH_HITTER_RECALL_SQL = (
    "WITH "
    + GOOD_ITEMS_CTE
    + ","
    + SPEC_HASH_CTE
    + """,
cand_cm AS (SELECT port, spec_id, item FROM (
  SELECT *, rank() OVER (PARTITION BY port, spec_id ORDER BY est_cm DESC) AS rk FROM cm_est) WHERE rk <= 10),
cand_cs AS (SELECT port, spec_id, item FROM (
  SELECT *, rank() OVER (PARTITION BY port, spec_id ORDER BY est_cs DESC) AS rk FROM cs_est) WHERE rk <= 10),
grid AS (SELECT p.port, s.spec_id, p.n_true
         FROM (SELECT port, count(*)::BIGINT AS n_true FROM hitters GROUP BY port) p,
              (SELECT DISTINCT spec_id FROM sketch_specs) s),
counted AS (
  SELECT g.port, g.spec_id, g.n_true,
    (SELECT count(*) FROM cand_cm c WHERE c.port = g.port AND c.spec_id = g.spec_id)::BIGINT AS n_cand_cm,
    (SELECT count(*) FROM cand_cs c WHERE c.port = g.port AND c.spec_id = g.spec_id)::BIGINT AS n_cand_cs,
    (SELECT count(*) FROM cand_cm c JOIN hitters h ON h.port = c.port AND h.item = c.item
      WHERE c.port = g.port AND c.spec_id = g.spec_id)::BIGINT AS found_cm,
    (SELECT count(*) FROM cand_cs c JOIN hitters h ON h.port = c.port AND h.item = c.item
      WHERE c.port = g.port AND c.spec_id = g.spec_id)::BIGINT AS found_cs
  FROM grid g)
SELECT port, spec_id, n_true, n_cand_cm, n_cand_cs, found_cm, found_cs,
       found_cm / n_true AS recall_cm, found_cs / n_true AS recall_cs
FROM counted
"""
)

PER_BATCH_COUNTS_SQL = (
    "WITH "
    + GOOD_ITEMS_CTE
    + "SELECT port, batch_no, item, count(*)::BIGINT AS freq FROM good GROUP BY ALL"
)

FEED_BATCH_REPORT_SQL = (
    "WITH "
    + GOOD_ITEMS_CTE
    + """,
per_batch AS (
  SELECT port, batch_no, count(*)::BIGINT AS n_rows, count(item)::BIGINT AS n_items,
         count(DISTINCT item)::BIGINT AS n_distinct
  FROM parsed GROUP BY port, batch_no)
SELECT port, batch_no, n_rows, n_items, (n_rows - n_items)::BIGINT AS n_bad, n_distinct,
       sum(n_items) OVER (PARTITION BY port ORDER BY batch_no
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS total_items
FROM per_batch
"""
)

FEED_LATE_LINES_SQL = """
WITH arrivals AS (
  SELECT port, seq, batch_no, min(sent_at) AS sent_at,
         row_number() OVER (PARTITION BY port, seq ORDER BY batch_no) AS nth
  FROM item_feed GROUP BY port, seq, batch_no
),
lines AS (
  SELECT port, seq, min(CASE WHEN nth = 2 THEN batch_no END) AS resent FROM arrivals GROUP BY port, seq
),
runs AS (
  SELECT port, min(resent) AS batch_no
  FROM (SELECT *, count(*) FILTER (resent IS NULL) OVER (PARTITION BY port ORDER BY seq) AS run FROM lines)
  WHERE resent IS NOT NULL GROUP BY port, run
),
batches AS (
  SELECT port, batch_no, count(*)::BIGINT AS n_lines, count(*) FILTER (nth > 1)::BIGINT AS n_resent,
         count(*) FILTER (epoch_us(sent_at) < epoch_us(TIMESTAMPTZ '2026-11-06 06:00:00+00') + (batch_no - 60) * 1000000)::BIGINT AS n_late
  FROM arrivals GROUP BY port, batch_no
)
SELECT port, batch_no, n_lines, n_late, n_resent, coalesce(n_runs, 0)::BIGINT AS n_runs
FROM batches LEFT JOIN (SELECT port, batch_no, count(*) AS n_runs FROM runs GROUP BY ALL) USING (port, batch_no)
"""
