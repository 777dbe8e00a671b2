SELECT * REPLACE (
    CASE WHEN anho = trunc(anho) THEN try_cast(anho AS BIGINT) END AS anho,
    CASE WHEN txzona = trunc(txzona) THEN try_cast(txzona AS BIGINT) END AS txzona
)
FROM $cell_numbers
