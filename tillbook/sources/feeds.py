"""Read and write input tables as CSV or JSON feeds in UTF-8 text files.

Each record is a single line, so large files are splittable and a corrupt record cannot affect its
neighbours. In CSV, fields are quoted as in RFC 4180, null is an empty field or ``\\N``, and a backslash,
CR or LF inside a string is escaped with a backslash. Timestamps are ISO 8601, in UTC unless they specify a zone.

Fields are first parsed as strings, then validated against their declared types. This distinguishes malformed
records from well-formed ones with invalid values, and stops Spark's lenient casts from turning '12f' into 12.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode_outer,
    flatten,
    from_csv,
    from_json,
    get,
    inline,
    lit,
    replace,
    size,
    struct,
    to_csv,
    to_json,
)
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillbook.functions.numbers import parse_number
from tillbook.functions.sql import literal, to_aliased_columns, when
from tillbook.functions.text import escape_line_breaks
from tillbook.sources.tables import InputTable

FORMATS = ("csv", "json")

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_CSV_OPTIONS = {
    "nullValue": r"\N",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_FIELD_PATTERN = '(?:(?:"[^"]*+")++|[^",]*+)'

# Spark's CSV parser drops a NUL next to a quote. It also ends a record at U+FFFF and carries the remainder
# into the next row. Both characters are therefore escaped during parsing.
_SENTINEL_ESCAPES = {
    rf"\u{code_point:04X}": chr(code_point) for code_point in (0, 0xFFFF)
}
_ESCAPES = {r"\n": "\n", r"\r": "\r"} | _SENTINEL_ESCAPES

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_LOCAL_TIMESTAMP_PATTERN = (
    r"[+-]?[0-9]{4,6}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?"
)
_ZONE_OFFSET_PATTERN = "(?:Z|[+-][0-9]{2}:[0-9]{2})"


def serialize_record(schema: StructType, feed_format: str) -> Column:
    """Serialize the columns in ``schema`` as a single feed line."""
    if _validate_format(feed_format) == "json":
        return to_json(
            struct(*schema.names), _TIMESTAMP_OPTIONS | {"ignoreNullFields": "false"}
        )
    fields = {
        field.name: (
            escape_line_breaks(field.name) if _is_string_field(field) else field.name
        )
        for field in schema
    }
    return to_csv(
        struct(*to_aliased_columns(**fields)), _TIMESTAMP_OPTIONS | _CSV_OPTIONS
    )


def write_feed(df: DataFrame, path: str, feed_format: str) -> None:
    """Write ``df`` to a new directory as a feed that round-trips losslessly through ``parse_records``."""
    df.select(serialize_record(df.schema, feed_format)).write.text(path)


def read_records(spark: SparkSession, path: str, table: InputTable) -> DataFrame:
    """Read each raw ``record`` of a feed with its source ``file``, skipping headers that match the table's columns."""
    header = ",".join(StructType.fromDDL(table.schema).names)
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file", "value AS record"
    )
    return lines.filter(f"record != {literal(header)}")


def parse_records(
    records: DataFrame,
    feed_format: str,
    table: InputTable,
    required: Sequence[str] = (),
) -> DataFrame:
    """Parse each ``record``, adding the columns of ``table`` and a ``damage`` error code, without a shuffle.

    MALFORMED_RECORD marks a record that is truncated or has extra content. UNREADABLE_FIELD marks a well-formed
    record that has a value of the wrong type, or is missing its key or a ``required`` value. In both cases only
    the first field is kept, provided it is a complete integer.
    """
    schema = StructType.fromDDL(table.schema)
    parse_fields = (
        _parse_csv_fields
        if _validate_format(feed_format) == "csv"
        else _parse_json_fields
    )
    # Generators stop Spark from inlining the parse expression into every column and filter that uses its result.
    raw_df = records.select(
        "*", explode_outer(array(parse_fields(schema))).alias("_texts")
    )
    typed_columns = to_aliased_columns(
        **{
            field.name: _cast_field_expr(f"_texts.{field.name}", field, feed_format)
            for field in schema
        }
    )
    typed_df = raw_df.select("*", inline(array(struct(*typed_columns))))

    expects_value = {
        name: "true" if name in (*table.key, *required) else f"isnotnull(_texts.{name})"
        for name in schema.names
    }
    has_invalid_field = " OR ".join(
        f"{name} IS NULL AND {condition}" for name, condition in expects_value.items()
    )
    error_code_expr = f"CASE WHEN _texts IS NULL THEN 'MALFORMED_RECORD' WHEN {has_invalid_field} THEN 'UNREADABLE_FIELD' END"
    first_field, *other_fields = schema.names
    first_field_pattern = (
        rf'^(?:\s*\{{\s*"{first_field}"\s*:\s*)?"?({_INTEGER_PATTERN})"?\s*,'
    )
    fallback_expr = f"try_cast(regexp_extract(record, {literal(first_field_pattern)}, 1) AS {schema[first_field].dataType.simpleString()})"
    output_exprs = {first_field: f"coalesce({first_field}, {fallback_expr})"} | {
        name: when("damage IS NULL", name) for name in other_fields
    }
    return typed_df.selectExpr("*", f"{error_code_expr} AS damage").select(
        *records.columns, *to_aliased_columns(**output_exprs), "damage"
    )


def _parse_csv_fields(schema: StructType) -> Column:
    """Parse ``record`` into string fields; return null if the field count is wrong or quotes are unbalanced."""
    escaped = col("record")
    for escape, character in _SENTINEL_ESCAPES.items():
        escaped = replace(escaped, lit(character), lit(escape))
    parsed = from_csv(
        escaped,
        f"{_to_string_schema(schema)}, _bad string",
        _CSV_OPTIONS | {"columnNameOfCorruptRecord": "_bad"},
    )
    well_formed = get(
        F.filter(array(parsed), lambda fields: fields["_bad"].isNull()), 0
    )
    return F.when(
        col("record").rlike(
            rf"\A(?!\s*\z){_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
        ),
        well_formed,
    )


def _parse_json_fields(schema: StructType) -> Column:
    """Parse ``record`` into string fields; return null unless it is exactly one JSON object.

    The parser ignores anything after a line's first value, so the record is wrapped in a two-element array.
    """
    wrapped = concat(lit("["), "record", lit(",null]"))
    parsed = from_json(
        wrapped,
        f"array<struct<{_to_string_schema(schema)}>>",
        {"allowSingleQuotes": "false"},
    )
    well_formed = F.filter(
        array(parsed), lambda objects: (size(objects) == 2) & get(objects, 1).isNull()
    )
    return get(flatten(well_formed), 0)


def _cast_field_expr(text: str, field: StructField, feed_format: str) -> str:
    """Build SQL that casts ``text`` to the field's type, yielding null for invalid values."""

    def matches(pattern: str) -> str:
        return f"{text} RLIKE {literal(rf'\A{pattern}\z')}"

    if _is_string_field(field):
        return _unescape_expr(text) if feed_format == "csv" else text
    if field.dataType == DoubleType():
        # The JSON parser returns an unquoted NaN or Infinity wrapped in quotes.
        text = f"btrim({text}, '\"')" if feed_format == "json" else text
        return f"IF({text} = 'NaN', double('NaN'), {parse_number(text)})"
    if field.dataType == TimestampType():
        utc_text = when(matches(_LOCAL_TIMESTAMP_PATTERN), f"{text} || 'Z'")
        return f"try_cast(IF({matches(_LOCAL_TIMESTAMP_PATTERN + _ZONE_OFFSET_PATTERN)}, {text}, {utc_text}) AS timestamp)"
    return when(
        matches(_INTEGER_PATTERN),
        f"try_cast({text} AS {field.dataType.simpleString()})",
    )


def _unescape_expr(text: str) -> str:
    """Build SQL that unescapes ``text``, splitting on escaped backslashes first so they cannot start another escape."""
    part_expr = "part"
    for escape, character in _ESCAPES.items():
        part_expr = f"replace({part_expr}, {literal(escape)}, {literal(character)})"
    return rf"array_join(transform(split({text}, r'\\\\'), part -> {part_expr}), '\\')"


def _to_string_schema(schema: StructType) -> str:
    return ", ".join(f"{name} string" for name in schema.names)


def _is_string_field(field: StructField) -> bool:
    return field.dataType == StringType()


def _validate_format(feed_format: str) -> str:
    if feed_format not in FORMATS:
        raise ValueError(
            f"A feed's format must be one of {FORMATS}, not {feed_format!r}."
        )
    return feed_format
