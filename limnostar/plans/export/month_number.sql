SELECT
    fila,
    mes,
    list_position(
        ['ENERO', 'FEBRERO', 'MARZO', 'ABRIL', 'MAYO', 'JUNIO', 'JULIO', 'AGOSTO', 'SETIEMBRE',
         'OCTUBRE', 'NOVIEMBRE', 'DICIEMBRE'],
        replace(upper(strip_accents(mes)), 'SEPTIEMBRE', 'SETIEMBRE')
    )::BIGINT AS mes_num
FROM $stripped_cells
