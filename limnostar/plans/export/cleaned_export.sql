-- Every export row with all of its columns cleaned.
SELECT *, cuc AS campaign_id
FROM $clean_text
JOIN $clean_numbers USING (fila)
JOIN $clean_dates USING (fila)
JOIN (SELECT fila, mes_num FROM $month_number) USING (fila)
JOIN $first_present_value USING (fila)
