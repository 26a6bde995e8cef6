-- with: unit_vectors
SELECT community_name, vector FROM unit_vectors WHERE community_name IS NOT NULL
