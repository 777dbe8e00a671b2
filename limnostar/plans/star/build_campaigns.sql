SELECT
    campaign_id, cuc, expediente, txorigen, coordinacion, fechaini, fechafin, anho, mes, mes_num,
    tarea_tdr, matriz, laboratorio_anonimizado, rs
FROM $cleaned_readings
QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY fila) = 1
