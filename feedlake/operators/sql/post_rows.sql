SELECT DISTINCT * FROM post_snapshots
