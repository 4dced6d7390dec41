"""Strict JSON parsing and exact JSON serialization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, as_column, evaluate_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+")'

# UTF-16 code units that have a short JSON escape sequence.
_SHORT_ESCAPES = {
    "0008": r"\b",
    "0009": r"\t",
    "000a": r"\n",
    "000c": r"\f",
    "000d": r"\r",
    "0022": r"\"",
    "005c": r"\\",
}


def decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(as_column(data).cast("string"))


def with_json_object(
    df: DataFrame, output_col: str, payload: ColumnOrName, fields: str
) -> DataFrame:
    """Parse ``payload`` into a struct column of ``fields``, or null if it is not a single UTF-8 JSON object.

    A field with a type mismatch becomes null without affecting the other fields.
    """
    return _with_strict_json(
        df,
        output_col,
        payload,
        decode_utf8(payload),
        f"struct<{fields}, {_SENTINEL_FIELD} string>",
    )


def with_tagged_fields(
    df: DataFrame, output_col: str, payload: ColumnOrName
) -> DataFrame:
    """Like :func:`with_json_object`, but parse all top-level fields into a map for :func:`field_types`."""
    tagged = F.regexp_replace(decode_utf8(payload), _STRING_TOKEN, '"s$1')
    return _with_strict_json(df, output_col, payload, tagged, "map<string, string>")


def field_types(tagged_fields: ColumnOrName) -> Column:
    """Return an array of ``(field_name, json_type)``, keeping the last occurrence of a duplicate key.

    Every string is prefixed with ``s`` before parsing, so the first character of a value
    identifies its type even though Spark returns all values as strings.
    """
    keys = F.map_keys(tagged_fields)
    entries = F.map_entries(tagged_fields)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    def describe_field(entry: Column) -> Column:
        first_char = F.substring(entry["value"], 1, 1)
        json_type = (
            F.when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return F.struct(
            F.substr(entry["key"], F.lit(2)).alias("field_name"),
            json_type.alias("json_type"),
        )

    has_unique_keys = F.size(F.array_distinct(keys)) == F.size(keys)
    return F.transform(
        F.when(has_unique_keys, entries).otherwise(
            F.filter(entries, is_last_occurrence)
        ),
        describe_field,
    )


def _with_strict_json(
    df: DataFrame, output_col: str, payload: ColumnOrName, text: Column, schema: str
) -> DataFrame:
    # from_json stops after the first value and ignores trailing content. To detect it, wrap the text
    # in an array followed by a sentinel holding the payload's hash. The sentinel is parsed as the
    # second element only if the text is exactly one JSON value.
    sentinel = F.xxhash64(payload).cast("string")
    document = F.concat(
        F.lit("["), text, F.lit(f',{{"{_SENTINEL_FIELD}":"'), sentinel, F.lit('"}]')
    )
    parsed = df.withColumn(
        output_col,
        evaluate_once(F.from_json(document, f"array<{schema}>", _STRICT_JSON_OPTIONS)),
    )
    return parsed.withColumn(
        output_col,
        F.when(F.get(output_col, 1)[_SENTINEL_FIELD] == sentinel, F.get(output_col, 0)),
    )


def string_value(value: ColumnOrName) -> Column:
    """Extract a JSON string from a variant, returning null for any other type."""
    return F.when(
        F.schema_of_variant(value) == "STRING", as_column(value).cast("string")
    )


def number_value(value: ColumnOrName) -> Column:
    """Extract an unquoted JSON number from a variant, returning null for any other type."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"),
        as_column(value).try_cast("double"),
    )


def to_json_object(*fields: ColumnOrName) -> Column:
    """Serialize the fields as a JSON object, including nulls."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def escape_json_ascii(text: ColumnOrName) -> Column:
    """Escape JSON string content to printable ASCII, using lowercase ``\\u`` escapes and leaving ``/`` unescaped."""
    text = as_column(text)
    short_escapes = F.create_map(
        *(F.lit(part) for entry in _SHORT_ESCAPES.items() for part in entry)
    )

    def escape_code_unit(code_unit: Column) -> Column:
        printable = F.when(
            code_unit.between("0020", "007e"), F.decode(F.unhex(code_unit), "UTF-16BE")
        )
        return F.coalesce(
            F.try_element_at(short_escapes, code_unit),
            printable,
            F.concat(F.lit(r"\u"), code_unit),
        )

    code_units = F.regexp_extract_all(
        F.lower(F.hex(F.encode(text, "UTF-16BE"))), F.lit("(....)")
    )
    return F.when(
        text.rlike(r'["\\]|[^ -~]'),
        F.array_join(F.transform(code_units, escape_code_unit), ""),
    ).otherwise(text)
