"""Ratings: candidate sampling, display cards, current ratings and user behavior reports."""
