-- One row per number in a value column, ranked within its export row by column priority.
WITH listed AS (
    SELECT
        fila,
        unnest(range(7)) AS priority,
        unnest([
            'otros', 'btex', 'hidrocarburos_aromaticos_policiclicos_pah', 'metales_disueltos',
            'metales_disueltos_por_icp_ms_incluido_hg', 'metales_totales',
            'metales_totales_por_icp_ms_incluido_hg'
        ]) AS tipo_muestra,
        unnest([
            otros, btex, hidrocarburos_aromaticos_policiclicos_pah, metales_disueltos,
            metales_disueltos_por_icp_ms_incluido_hg, metales_totales,
            metales_totales_por_icp_ms_incluido_hg
        ]) AS resultado
    FROM $cell_numbers
)
SELECT
    fila, tipo_muestra, resultado,
    row_number() OVER (PARTITION BY fila ORDER BY priority) AS place
FROM listed
WHERE resultado IS NOT NULL
