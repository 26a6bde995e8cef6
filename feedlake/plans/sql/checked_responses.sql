SELECT *, coalesce(status = 200 AND json_valid(body), false) AS succeeded,
    printf('%s/%s/%s/page=%05d/data.json', source, tag,
        strftime(fetched_at, 'year=%Y/month=%m/day=%d/hour=%H'), page) AS object_key
FROM api_responses
