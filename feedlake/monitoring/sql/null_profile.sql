-- with: snapshot_cells
SELECT source, source_file, column_name, count(*) AS total_rows,
    count(*) - count(cell) AS null_count,
    round_even(1000 * null_count / total_rows, 0) / 1000 AS null_rate
FROM snapshot_cells GROUP BY 1, 2, 3 HAVING null_count > 0
