-- with: snapshot_cells
WITH days AS (
    SELECT source, fetched_at::DATE AS fetch_date, column_name, count(*) AS total_rows,
        count(*) - count(cell) AS "nulls",
        count(*) FILTER (NOT regexp_matches(cell, '[^\t-\r\x85\pZ]')) AS blanks
    FROM snapshot_cells GROUP BY ALL
)
SELECT *, ("nulls" + blanks) / total_rows AS missing_rate,
    sum("nulls" + blanks) OVER earlier / sum(total_rows) OVER earlier AS trailing_rate,
    coalesce(round(missing_rate - trailing_rate, 9) > 0.1, false) AS is_spike
FROM days
WINDOW earlier AS (
    PARTITION BY source, column_name ORDER BY fetch_date
    RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
