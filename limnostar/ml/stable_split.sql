SELECT measurement_id, split FROM $split_rows
