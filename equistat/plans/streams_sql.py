"""Expected-result SQL (DuckDB dialect) for the streaming feed jobs' final results.

A streaming job's final result does not depend on how the feed was cut into
micro-batches, so each is stated here over the whole table.
"""

from equistat.plans.feeds_sql import GOOD_ITEMS_CTE, SPEC_HASH_CTE

# The threshold gate: whole batches per port in batch_no order while the good
# items of earlier batches sum to less than 200000; then accepted counts.
ACCEPTED_CTE = (
    GOOD_ITEMS_CTE.replace(
        "freq AS (SELECT port, item, count(*)::BIGINT AS freq FROM good GROUP BY port, item)",
        r"""per_batch AS (
  SELECT port, batch_no, count(item) AS n_items FROM parsed GROUP BY port, batch_no
),
gated AS (
  SELECT port, batch_no,
         coalesce(sum(n_items) OVER (PARTITION BY port ORDER BY batch_no
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM per_batch
),
accepted_batches AS (SELECT port, batch_no FROM gated WHERE before < 200000),
last_batches AS (SELECT port, max(batch_no)::BIGINT AS last_batch FROM accepted_batches GROUP BY port),
freq AS (
  SELECT g.port, g.item, count(*)::BIGINT AS freq
  FROM good g JOIN accepted_batches USING (port, batch_no)
  GROUP BY g.port, g.item
)""",
    )
)

RUNNING_SKETCHES_SQL = (
    "WITH "
    + GOOD_ITEMS_CTE
    + ","
    + SPEC_HASH_CTE
    + """
SELECT 'cm' AS kind, port, spec_id, row_id, bucket, counter FROM cm_cells WHERE counter <> 0
UNION ALL
SELECT 'cs' AS kind, port, spec_id, row_id, bucket, counter FROM cs_cells WHERE counter <> 0
"""
)

INGEST_UNTIL_THRESHOLD_SQL = (
    "WITH "
    + ACCEPTED_CTE
    + """
SELECT f.port, f.item, f.freq, l.last_batch FROM freq f JOIN last_batches l USING (port)
"""
)

STREAM_FREQUENCY_REPORT_SQL = (
    "WITH "
    + ACCEPTED_CTE
    + ","
    + SPEC_HASH_CTE
    + """,
errs AS (
  SELECT h.port, count(*)::BIGINT AS n_hitters,
         avg(abs(h.freq - m.est_cm) / h.freq) AS avg_err_cm,
         avg(abs(h.freq - s.est_cs) / h.freq) AS avg_err_cs
  FROM hitters h
  JOIN cm_est m ON m.port = h.port AND m.item = h.item AND m.spec_id = 5
  JOIN cs_est s ON s.port = h.port AND s.item = h.item AND s.spec_id = 5
  GROUP BY h.port
),
totals AS (SELECT port, sum(freq)::BIGINT AS n_items, count(*)::BIGINT AS n_distinct FROM freq GROUP BY port)
SELECT t.port, t.n_items, t.n_distinct, coalesce(e.n_hitters, 0)::BIGINT AS n_hitters,
       coalesce(e.avg_err_cm, 0) AS avg_err_cm, coalesce(e.avg_err_cs, 0) AS avg_err_cs, l.last_batch
FROM totals t JOIN last_batches l USING (port) LEFT JOIN errs e USING (port)
"""
)

STREAM_TOP_K_LISTING_SQL = (
    "WITH "
    + ACCEPTED_CTE
    + ","
    + SPEC_HASH_CTE
    + """
SELECT l.port, l.rank::INTEGER AS rank, l.item, l.freq, e.est_cm
FROM (SELECT port, item, freq,
             row_number() OVER (PARTITION BY port ORDER BY freq DESC, item ASC) AS rank
      FROM freq) l
JOIN cm_est e ON e.port = l.port AND e.item = l.item AND e.spec_id = 5
WHERE l.rank <= 10
"""
)

HOURLY_ITEM_CHANGES_SQL = f"""
WITH {GOOD_ITEMS_CTE},
lines AS (
  SELECT port, date_trunc('hour', arg_min(sent_at, batch_no) AT TIME ZONE 'UTC') AS hour, arg_min(value, batch_no) AS value
  FROM item_feed GROUP BY port, seq
),
counts AS (
  SELECT l.port, l.hour, p.item, count(*)::BIGINT AS freq
  FROM lines l JOIN (SELECT DISTINCT value, item FROM parsed WHERE item IS NOT NULL) p USING (value) GROUP BY ALL
),
pairs AS (
  SELECT coalesce(a.port, b.port) AS port, coalesce(a.hour, b.hour + INTERVAL 1 HOUR) AS hour, coalesce(a.item, b.item) AS item,
         coalesce(a.freq, 0) AS freq, coalesce(b.freq, 0) AS prev_freq
  FROM counts a FULL JOIN counts b ON a.port = b.port AND a.item = b.item AND a.hour = b.hour + INTERVAL 1 HOUR
)
SELECT port, hour, rank::INTEGER AS rank, item, freq, prev_freq, freq - prev_freq AS change
FROM (SELECT *, row_number() OVER (PARTITION BY port, hour ORDER BY abs(freq - prev_freq) DESC, item) AS rank
      FROM pairs SEMI JOIN counts USING (port, hour) WHERE freq <> prev_freq)
WHERE rank <= 10
"""
