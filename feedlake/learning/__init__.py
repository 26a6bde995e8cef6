"""Models trained on ratings, embeddings and text."""
