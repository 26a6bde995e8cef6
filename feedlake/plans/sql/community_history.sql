WITH readings AS (
    SELECT url, fetched_at, coalesce(title, '') AS title, coalesce(description, '') AS description,
        is_nsfw IS TRUE AS is_nsfw
    FROM community_snapshots WHERE url != ''
    QUALIFY row_number() OVER (PARTITION BY url, fetched_at ORDER BY source_file DESC, pos DESC) = 1
), changes AS (
    FROM readings
    QUALIFY (title, description, is_nsfw) IS DISTINCT FROM
        lag((title, description, is_nsfw)) OVER (PARTITION BY url ORDER BY fetched_at)
)
SELECT url, (row_number() OVER versions)::INTEGER AS version_no, title, description, is_nsfw,
    fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to,
    valid_to IS NULL AS is_current
FROM changes WINDOW versions AS (PARTITION BY url ORDER BY fetched_at)
