"""Recommender evaluation: blind user tests and offline backtests."""
