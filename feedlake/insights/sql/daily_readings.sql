SELECT *, fetched_at::DATE AS fetch_date
FROM community_snapshots WHERE url != '' AND subscribers >= 0
QUALIFY row_number() OVER (
    PARTITION BY url, fetch_date ORDER BY fetched_at DESC, source_file DESC, pos DESC) = 1
