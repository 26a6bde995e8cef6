-- with: raw_views
FROM raw_views
WHERE kind = 'posts' AND len(json_keys(v, '$.post')) > 0 AND len(json_keys(v, '$.community')) > 0
UNION ALL
FROM raw_views
WHERE kind = 'communities' AND (v ->> '$.community.name') != ''
QUALIFY row_number() OVER (PARTITION BY object_key, v ->> '$.community.name' ORDER BY pos) = 1
