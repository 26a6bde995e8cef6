-- with: post_rows = accepted_posts, clean_posts
FROM clean_posts
