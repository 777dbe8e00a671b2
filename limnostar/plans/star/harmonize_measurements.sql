SELECT
    measurement_id,
    campaign_id,
    point_id,
    fecha_pto,
    hora_pto,
    usual AS parametro,
    signo_parametro,
    regexp_replace(m.unidad_medida_parametro, '^[m\x{B5}\x{3BC}]g/[Ll]\z', 'mg/L')
        AS unidad_medida_parametro,
    tipo_muestra,
    if(isnan(m.resultado), NULL, m.resultado)
        / if(regexp_full_match(m.unidad_medida_parametro, '[\x{B5}\x{3BC}]g/[Ll]'), 1000, 1)
        AS resultado,
    m.parametro AS parametro_original,
    m.unidad_medida_parametro AS unidad_original
FROM mediciones AS m LEFT JOIN $analyte_spellings USING (parametro)
