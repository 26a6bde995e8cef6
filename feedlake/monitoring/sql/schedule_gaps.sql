-- with: all_listings
WITH slots AS (
    SELECT source, tag, slot, EXISTS (
        FROM all_listings l
        WHERE l.source = s.source AND l.tag = s.tag
            AND fetched_at >= slot AND fetched_at < slot + to_hours(interval_hours)) AS is_filled
    FROM feed_streams s,
        range(TIMESTAMP '2026-01-12', TIMESTAMP '2026-02-09', INTERVAL 1 HOUR) AS hours(slot)
    WHERE hour(slot) % interval_hours = 0
), numbered AS (
    SELECT *, count(*) FILTER (is_filled) OVER (stream ORDER BY slot) AS stretch,
        slot = max(slot) OVER stream AS is_last
    FROM slots WINDOW stream AS (PARTITION BY source, tag)
)
SELECT source, tag, min(slot) AS first_missed, max(slot) AS last_missed,
    count(*) AS missed_slots, bool_or(is_last) AS is_open
FROM numbered WHERE NOT is_filled GROUP BY source, tag, stretch
