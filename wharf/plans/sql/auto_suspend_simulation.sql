-- Time each warehouse would be on, and idle, under four auto-suspend timeouts, by merging overlapping spans.
WITH runs AS (
    SELECT DISTINCT ON (query_id) warehouse_name, start_time AS a, coalesce(end_time, start_time + to_milliseconds(total_elapsed_time)) AS b
    FROM query_history WHERE warehouse_name IS NOT NULL
), spans AS (
    SELECT warehouse_name, t, epoch_us(a) AS a, epoch_us(b) + CAST(t AS BIGINT) * 1000000 AS b
    FROM runs, (SELECT unnest([0, 180, 300, 600, 3600]) AS t) WHERE b > a
), marked AS (
    SELECT *, coalesce(a > max(b) OVER (PARTITION BY warehouse_name, t ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens FROM spans
), numbered AS (
    SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY warehouse_name, t ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS stretch FROM marked
), stretches AS (
    SELECT warehouse_name, t, stretch, max(b) - min(a) AS micros FROM numbered GROUP BY 1, 2, 3
), totals AS (
    SELECT warehouse_name, t, sum(micros) AS micros, count(*) AS resumes FROM stretches GROUP BY 1, 2
)
SELECT x.warehouse_name, x.t AS timeout_sec, CAST(CAST(x.micros AS DECIMAL(30,0)) * 0.000001 AS DECIMAL(38,6)) AS running_seconds,
       CAST(CAST(x.micros - busy.micros AS DECIMAL(30,0)) * 0.000001 AS DECIMAL(38,6)) AS idle_seconds, x.resumes
FROM totals x JOIN totals busy ON busy.warehouse_name = x.warehouse_name AND busy.t = 0 WHERE x.t > 0
