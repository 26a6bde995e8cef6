-- with: all_listings
SELECT DISTINCT source, source_file, pos, community_name, url,
    if(regexp_matches(community_name, '[^\t-\r\x85\pZ]'), [], ['blank_name'])
        || if(subscribers < 0, ['negative_subscribers'], [])
        || if(url != '', [], ['no_url']) AS reasons,
    reasons[1] AS reason
FROM all_listings WHERE reason IS NOT NULL
