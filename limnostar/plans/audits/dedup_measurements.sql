SELECT min(measurement_id) AS measurement_id, * EXCLUDE measurement_id, count(*) AS n_copies
FROM $stored_measurements
GROUP BY ALL
