"""Analytics on post and community listings."""
