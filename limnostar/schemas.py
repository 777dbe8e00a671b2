"""Column names, column roles and table schemas.

The names are Spanish because the laboratories deliver them that way; the README has a glossary.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

# The 30 known columns of a laboratory export, grouped by role.
CAMPAIGN_COLUMNS = (
    "cuc",
    "expediente",
    "txorigen",
    "coordinacion",
    "fechaini",
    "fechafin",
    "anho",
    "mes",
    "tarea_tdr",
    "matriz",
    "laboratorio_anonimizado",
    "rs",
)
COORDINATE_COLUMNS = ("coord_norte", "coord_este")
LOCATION_COLUMNS = (
    "punto_muestreo",
    "tipo_punto",
    "txubigeo",
    "txzona",
    *COORDINATE_COLUMNS,
)
READING_COLUMNS = (
    "fecha_pto",
    "hora_pto",
    "parametro",
    "signo_parametro",
    "unidad_medida_parametro",
)
# In priority order: a row's result comes from the first column with a numeric value.
VALUE_COLUMNS = (
    "otros",
    "btex",
    "hidrocarburos_aromaticos_policiclicos_pah",
    "metales_disueltos",
    "metales_disueltos_por_icp_ms_incluido_hg",
    "metales_totales",
    "metales_totales_por_icp_ms_incluido_hg",
)
EXPORT_COLUMNS = (
    *CAMPAIGN_COLUMNS,
    *LOCATION_COLUMNS,
    *READING_COLUMNS,
    *VALUE_COLUMNS,
)

# The same columns, grouped by data type after cleaning.
DATE_COLUMNS = ("fechaini", "fechafin", "fecha_pto")
INTEGER_COLUMNS = ("anho", "txzona")
DECIMAL_COLUMNS = (*COORDINATE_COLUMNS, *VALUE_COLUMNS)
TEXT_COLUMNS = tuple(
    name
    for name in EXPORT_COLUMNS
    if name not in DATE_COLUMNS + INTEGER_COLUMNS + DECIMAL_COLUMNS
)

RESULT_COLUMNS = ("tipo_muestra", "resultado")
PERIOD_COLUMNS = ("anho", "mes_num")
ANALYTE_AND_TYPE = ("parametro", "tipo_muestra")
ANALYTE_AND_UNIT = ("parametro", "unidad_medida_parametro")

TOTAL_METALS = "metales_totales"
DISSOLVED_METALS = "metales_disueltos"
BELOW_DETECTION_LIMIT = "<"

_COLUMN_TYPES: dict[str, DataType] = {
    **dict.fromkeys((*TEXT_COLUMNS, "campaign_id", "tipo_muestra"), StringType()),
    **dict.fromkeys(
        (*INTEGER_COLUMNS, "mes_num", "fila", "point_id", "measurement_id"), LongType()
    ),
    **dict.fromkeys((*DECIMAL_COLUMNS, "resultado"), DoubleType()),
    **dict.fromkeys(DATE_COLUMNS, TimestampNTZType()),
}


def schema_of(*columns: str, **extra_fields: str | DataType) -> StructType:
    """Build a schema of known columns with their cleaned types, then extra ``name=type`` fields."""
    schema = StructType()
    for name, data_type in (
        {name: _COLUMN_TYPES[name] for name in columns} | extra_fields
    ).items():
        schema.add(name, data_type)
    return schema


POINTS_SCHEMA = schema_of("point_id", *LOCATION_COLUMNS)
CAMPAIGNS_SCHEMA = schema_of(
    "campaign_id",
    "cuc",
    "expediente",
    "txorigen",
    "coordinacion",
    "fechaini",
    "fechafin",
    "anho",
    "mes",
    "mes_num",
    "tarea_tdr",
    "matriz",
    "laboratorio_anonimizado",
    "rs",
)
# All measurement columns except the surrogate key.
MEASUREMENT_CONTENT_COLUMNS = (
    "campaign_id",
    "point_id",
    *READING_COLUMNS,
    *RESULT_COLUMNS,
)
MEASUREMENTS_SCHEMA = schema_of("measurement_id", *MEASUREMENT_CONTENT_COLUMNS)

EXPORT_SCHEMA = schema_of("fila", **dict.fromkeys(EXPORT_COLUMNS, "string"))
CSV_RECORDS_SCHEMA = schema_of(registro_id="long", archivo="string", texto="string")
JSON_LINES_SCHEMA = schema_of(linea_id="long", archivo="string", texto="string")
PREDICTIONS_SCHEMA = schema_of(
    prediction_id="long",
    modelo="string",
    run_tag="string",
    tipo_punto="string",
    anho="double",
    label="double",
    prediction="double",
    probability=ArrayType(DoubleType()),
)

TABLE_SCHEMAS = {
    "puntos": POINTS_SCHEMA,
    "campanas": CAMPAIGNS_SCHEMA,
    "mediciones": MEASUREMENTS_SCHEMA,
    "lecturas": EXPORT_SCHEMA,
    "registros_csv": CSV_RECORDS_SCHEMA,
    "lineas_json": JSON_LINES_SCHEMA,
    "predicciones": PREDICTIONS_SCHEMA,
}
