-- The cleaned export rows that have a result.
SELECT * FROM $cleaned_export WHERE resultado IS NOT NULL
