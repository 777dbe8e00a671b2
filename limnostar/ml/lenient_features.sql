-- The slot for unseen point types is constant in training, so scaling makes it 0 everywhere.
SELECT * REPLACE (list_append(features, 0) AS features) FROM $strict_features
