"""Text corpus preprocessing for language model training.

The operators take DataFrames of documents with an integer `doc_id` and a string `text`. Null text
is treated as an empty string. Nothing else in feedlake depends on this package.
"""
