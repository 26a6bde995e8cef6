"""Recommenders based on embedding similarity, collaborative filtering and popularity."""
