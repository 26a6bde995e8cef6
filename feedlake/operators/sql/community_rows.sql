SELECT DISTINCT * FROM community_snapshots
