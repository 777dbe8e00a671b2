"""JSON Lines readers and writers, with schema inference for files without a declared schema."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    posexplode,
    regexp_replace,
    reverse,
    size,
    sort_array,
    substr,
    substring_index,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from limnostar.functions.dates import parse_iso_timestamp
from limnostar.functions.text import is_blank
from limnostar.operators.shaping import nans_to_nulls
from limnostar.session import temporary_settings
from limnostar.sources.scratch import materialize
from limnostar.sources.text_files import read_lines, relative_path, source_name

REJECTED_LINE = "rejected_line"

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"
# Randomised so that input data cannot collide with or spoof internal names.
_INTERNAL_PREFIX = f"_{uuid.uuid4().hex[:16]}"
_CORRUPT_RECORD_COLUMN = f"{_INTERNAL_PREFIX}_corrupt"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_STRING_LITERAL_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_NEXT_NUMBER_PATTERN = rf'\G(?<before>(?:[^"0-9-]++|{_STRING_LITERAL_PATTERN})*+)(?<number>[0-9-][0-9.eE+-]*+)'
_STRING_MARKER = "s"
_NESTED_TYPES = ("struct", "array")
_JSON_PARSING_CONF = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def write_json_lines(rows: DataFrame, location: str) -> None:
    """Write a new folder of UTF-8 JSON Lines that other tools can read losslessly.

    Nulls and NaN become explicit nulls, timestamps use ISO local time with millisecond
    precision, and accented characters are not escaped.
    """
    nans_to_nulls(rows).write.options(
        ignoreNullFields=False, timestampNTZFormat=_TIMESTAMP_FORMAT
    ).json(location)


def read_json_lines(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Parse and validate every non-blank line against a declared schema.

    A line is valid if it is exactly one JSON object whose declared fields are missing, null or
    of the declared type; unknown fields are ignored. An invalid line yields a row of nulls with
    its raw text in an extra ``rejected_line`` column. String fields accept any value as JSON text.
    """
    timestamp_cols = [
        field.name for field in schema if isinstance(field.dataType, TimestampNTZType)
    ]
    raw_schema = StructType(
        [
            StructField(f.name, StringType()) if f.name in timestamp_cols else f
            for f in schema
        ]
    )
    lines = read_lines(spark, location).select("texto").filter(~is_blank(col("texto")))
    string_cols = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    parsed_df, values = _parse_preserving_number_text(lines, raw_schema, string_cols)
    parsed_df = parsed_df.withColumns(
        {name: parse_iso_timestamp(values[name]) for name in timestamp_cols}
    )

    is_valid = col("object").isNotNull()
    for name in timestamp_cols:
        is_valid &= values[name].isNull() | col(name).isNotNull()
        values[name] = col(name)
    return parsed_df.select(
        *(when(is_valid, value).alias(name) for name, value in values.items()),
        when(~is_valid, col("texto")).alias(REJECTED_LINE),
    )


def load_inferred_lines(
    spark: SparkSession, location: str, field_types: Mapping[str, str]
) -> DataFrame:
    """Load every line that is a single JSON object, using the types from :func:`infer_fields`.

    String fields accept any value as JSON text, and nested values become variants. Integers that
    overflow 64 bits become null. The result is materialised, so the JSON is parsed only once.
    """
    string_schema = StructType(
        [StructField(name, StringType()) for name in field_types]
    )
    string_cols = [
        name
        for name, dtype in field_types.items()
        if dtype in ("string", *_NESTED_TYPES)
    ]
    parsed_df, values = _parse_preserving_number_text(
        read_lines(spark, location), string_schema, string_cols
    )
    typed_cols = [
        (
            try_parse_json(values[name])
            if dtype in _NESTED_TYPES
            else values[name].try_cast(dtype)
        )
        for name, dtype in field_types.items()
    ]
    # Parquet supports neither names that differ only in case nor a table without columns.
    positional_cols = (
        value.alias(f"field_{index}") for index, value in enumerate(typed_cols)
    )
    with temporary_settings(spark, _JSON_PARSING_CONF):
        materialized_df = materialize(
            parsed_df.filter(col("object").isNotNull()).select(
                "block", *positional_cols
            )
        )
    return materialized_df.drop("block").toDF(*field_types)


def infer_fields(spark: SparkSession, base: str) -> DataFrame:
    """Infer the top-level fields of each JSON Lines table under ``base`` from a full scan.

    Returns ``archivo``, ``campo``, ``tipo`` and ``n_present`` (the field's non-null count). A mix
    of integers and floats widens to ``double``; any other mix of types falls back to ``string``.
    """
    # Skip the rejected records, which are stored as Parquet next to the JSON tables.
    lines = read_lines(spark, base).filter(~col("path").endswith(".parquet"))
    # Prefix every JSON string with a marker to distinguish "12" from 12 in a map of strings.
    marked_json = regexp_replace(
        "texto", _STRING_LITERAL_PATTERN, f'"{_STRING_MARKER}$1"'
    )
    parsed_df = _with_parsed_object(
        lines, marked_json, MapType(StringType(), StringType())
    )
    # There are few distinct record schemas, so aggregate by schema before exploding the fields.
    schema_counts_df = parsed_df.groupBy(
        "path",
        map_keys("object").alias("keys"),
        transform(map_values("object"), _infer_json_type).alias("kinds"),
    ).count()
    is_last_occurrence = array_position(reverse("keys"), col("key")) == (
        size("keys") - col("index")
    )
    fields_df = (
        schema_counts_df.select("*", posexplode("keys").alias("index", "key"))
        .filter(is_last_occurrence)
        .withColumn("kind", get("kinds", "index"))
    )

    table = source_name(
        substring_index(relative_path(spark, base, col("path")), "/", 1)
    )
    observed_types = sort_array(collect_set("kind"))
    common_type = (
        when(size(observed_types) == 1, get(observed_types, 0))
        .when(observed_types == lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    n_present = F.sum(when(col("kind").isNotNull(), col("count")).otherwise(0))
    return fields_df.groupBy(
        table.alias("archivo"),
        substr("key", lit(len(_STRING_MARKER) + 1)).alias("campo"),
    ).agg(common_type.alias("tipo"), n_present.alias("n_present"))


def _parse_preserving_number_text(
    lines: DataFrame, schema: StructType, string_cols: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Parse JSON lines, preserving the original text of numbers in ``string_cols``.

    Returns the lines with an ``object`` column, and an expression for each field. Spark converts
    these numbers through a double, so the few lines that may contain one are parsed a second
    time with every number quoted as a string.
    """
    line = col("texto")
    names_pattern = "|".join(name for name in string_cols if name.isidentifier())
    # A key with a non-word character could be an escaped form of any field name.
    needs_reparse = line.rlike(
        rf'"(?:{names_pattern}|\w*+[^\w"][^"]*+)"\s*+:\s*+[0-9\[{{-]'
    )
    quoted_json = regexp_replace(
        line,
        _NEXT_NUMBER_PATTERN,
        f'${{before}}"{_INTERNAL_PREFIX}${{number}}{_INTERNAL_PREFIX}"',
    )
    string_schema = StructType([schema[name] for name in string_cols])
    parsed_df = _with_parsed_object(lines, line, schema).withColumn(
        "as_typed", when(needs_reparse, from_json(quoted_json, string_schema))
    )

    values = {name: col("object")[name] for name in schema.names}
    for name in string_cols:
        original_text = regexp_replace(
            col("as_typed")[name], f'"?{_INTERNAL_PREFIX}"?', ""
        )
        values[name] = coalesce(original_text, values[name])
    return parsed_df, values


def _with_parsed_object(
    lines: DataFrame, text: Column, object_type: StructType | MapType
) -> DataFrame:
    """Add the parsed text as ``object``, which is null unless it is one ``object_type`` object.

    Spark ignores anything after a line's first JSON value. To detect trailing content, the line
    is wrapped in an array with a final sentinel and must parse to exactly those two elements.
    """
    if isinstance(object_type, StructType):
        object_type = StructType(
            [*object_type, StructField(_INTERNAL_PREFIX, StringType())]
        )
    wrapper_schema = (
        StructType()
        .add(_INTERNAL_PREFIX, ArrayType(object_type))
        .add(_CORRUPT_RECORD_COLUMN, "string")
    )
    wrapped_json = concat(
        lit(f'{{"{_INTERNAL_PREFIX}":['),
        text,
        lit(f',{{"{_INTERNAL_PREFIX}":"end"}}]}}'),
    )
    values = col("_parsed")[_INTERNAL_PREFIX]
    corrupt_record = col("_parsed")[_CORRUPT_RECORD_COLUMN]
    is_single_object = (
        corrupt_record.isNull()
        & (size(values) == 2)
        & (get(values, 1)[_INTERNAL_PREFIX] == "end")
    )
    return (
        lines.withColumn(
            "_parsed", from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn("object", when(is_single_object, get(values, 0)))
        .drop("_parsed")
    )


def _infer_json_type(value: Column) -> Column:
    return (
        when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?[0-9]+\z"), "bigint")
        .when(value.isNotNull(), "double")
    )
