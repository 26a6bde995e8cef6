-- with: post_rows, community_rows
SELECT published_date,
    make_timestamp(epoch_us(try_cast(published_date
        || if(regexp_matches(published_date, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ)))
        AS published,
    strftime(published, '%Y-%m-%d') AS created_date,
    date_sub('hour', published, TIMESTAMP '2026-02-14')::DOUBLE AS age_hours
FROM (SELECT published_date FROM post_rows UNION SELECT published_date FROM community_rows)
WHERE regexp_matches(published_date, '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d')
