"""Strict, typed access to JSON payloads.

Spark's JSON functions are lenient: they accept single quotes, ignore trailing content and return partial
results for malformed input. Here a payload is valid only if it is exactly one strict UTF-8 JSON value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER_PATTERN = r"-?\d[\d.eE+-]*+"
_DECIMAL_PATTERN = (
    r"(?i)\A\s*[+-]?((\d++\.?\d*+|\.\d++)(e[+-]?\d++)?|nan|inf|infinity)\s*\z"
)

_CORRUPT_RECORD_COLUMN = "_flaw"
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def with_json_struct(
    df: DataFrame, payload_col: str, schema: StructType, output_col: str
) -> DataFrame:
    """Parse the payload with ``schema`` into the struct ``output_col``; fields are null if it is not a JSON object.

    A type mismatch nulls only the affected field. Fast path: a flat object that matches the schema and ends
    at its first closing brace has no trailing content. Only other payloads need a second parse to validate.
    """
    text = F.col(payload_col).cast("string")
    parsed = F.from_json(
        text,
        StructType([*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]),
        _STRICT_OPTIONS,
    )
    ends_at_first_brace = F.octet_length(
        F.substring_index(text, "}", 1)
    ) + 1 == F.octet_length(text)
    is_flat_object = (
        F.col(output_col)[_CORRUPT_RECORD_COLUMN].isNull() & ends_at_first_brace
    )
    is_valid = F.when(is_flat_object, F.is_valid_utf8(text)).otherwise(
        _is_single_json_value(text, _parse_with_checksum(text))
    )
    return df.withColumn(output_col, parsed).withColumn(
        output_col, once(F.when(is_valid, F.col(output_col)))
    )


def with_json_variant(df: DataFrame, payload_col: str, output_col: str) -> DataFrame:
    """Parse a payload of any shape into ``output_col`` for :func:`get_json_value`; null for invalid JSON."""
    text = F.col(payload_col).cast("string")
    validated = F.when(
        _is_single_json_value(text, F.col(output_col)), F.col(output_col)
    )
    return df.withColumn(output_col, _parse_with_checksum(text)).withColumn(
        output_col, once(validated)
    )


def get_json_value(parsed: Column | str, path: str, sql_type: str) -> Column:
    """Return the value at a path such as ``$.data``, or null if it is missing or cannot be cast to ``sql_type``.

    When read as a ``variant``, a JSON ``null`` is not a SQL null, which distinguishes it from a missing key.
    """
    return F.try_variant_get(parsed, path.replace("$", "$[0]", 1), sql_type)


def extract_raw_json_object(text: Column, key: str) -> Column:
    """Extract the object under a top-level key of valid JSON as text, preserving numeric literals exactly.

    A flat object preceded only by string fields is extracted directly with a regex. Otherwise numbers are
    quoted before parsing and unquoted afterwards, because Spark's parser would round them to doubles.
    """
    prefix_pattern = rf'\A\s*\{{(?:\s*{_JSON_STRING_PATTERN}\s*:\s*{_JSON_STRING_PATTERN}\s*,)*+\s*"{key}"\s*:\s*'
    flat_matches = F.regexp_extract_all(
        text,
        F.lit(rf'{prefix_pattern}(\{{(?:[^"{{}}]++|{_JSON_STRING_PATTERN})*+\}})'),
        1,
    )

    # In practice a payload never contains its own checksum, so the marker matches only the numbers quoted here.
    marker = F.md5(text)
    next_number_pattern = (
        rf'\G((?:{_JSON_STRING_PATTERN}|[^"\d-]++)*+)({_JSON_NUMBER_PATTERN})'
    )
    quoted_json = F.regexp_replace(
        text, F.lit(next_number_pattern), F.concat(F.lit('$1"'), marker, F.lit('$2"'))
    )
    marked_number_pattern = F.concat(F.lit('"'), marker, F.lit('([^"]*+)"'))
    nested_object = F.regexp_replace(
        F.get_json_object(quoted_json, f"$.{key}"), marked_number_pattern, F.lit("$1")
    )
    return F.coalesce(F.get(flat_matches, 0), nested_object)


def parse_double(text: Column) -> Column:
    """Parse a decimal string as a double; null otherwise, even for Java literals such as ``12d`` or ``0x1p3``."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def json_type(sql_type: Column | str) -> Column:
    """Map a ``schema_of_variant`` result to its JSON type: string, number, boolean, null, array or object."""
    base_type = F.regexp_extract(sql_type, "^[A-Z]+", 0)
    return (
        F.when(base_type == "STRING", "string")
        .when(base_type == "BOOLEAN", "boolean")
        .when(base_type == "VOID", "null")
        .when(base_type == "ARRAY", "array")
        .when(base_type == "OBJECT", "object")
        .otherwise("number")
    )


def variant_as_string(value: Column) -> Column:
    """Cast a JSON string variant to a string; null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def variant_as_double(value: Column) -> Column:
    """Cast a JSON number variant to a double; null for any other type, including quoted numbers."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so the optimizer cannot inline it into downstream filters."""
    return F.explode(F.array(expr))


def _parse_with_checksum(text: Column) -> Column:
    """Parse ``[text, checksum]``. The checksum is the second element only if the text is a single JSON value."""
    return F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text), F.lit("]"))
    )


def _is_single_json_value(text: Column, parsed: Column) -> Column:
    return F.is_valid_utf8(text) & (
        F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(text)
    )
