-- with: file_faults
SELECT *, map_from_entries([
    (path, if(json_exists(v, '$.' || path),
        trunc((v ->> ('$.' || path))::DECIMAL(38, 9)), 0)::BIGINT)
    FOR path IN ['post.id', 'community.id', 'creator.id', 'counts.score', 'counts.comments',
        'counts.upvotes', 'counts.downvotes', 'counts.subscribers', 'counts.posts',
        'counts.users_active_week']
    IF (v ->> ('$.' || path)) IS NULL OR try_cast(v ->> ('$.' || path) AS BIGINT) IS NOT NULL
]) AS numbers
FROM kept_views ANTI JOIN (FROM file_faults WHERE reason != 'date') USING (object_key)
