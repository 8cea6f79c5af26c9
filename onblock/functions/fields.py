"""Column expressions for parsing CSV lines and fields.

Spark's CSV reader silently repairs malformed quoting and expects the same header in all files.
These expressions allow each delivered file to be validated line by line against its own header.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType, IntegralType

# Matches one RFC 4180 field and its comma, anchored at the end of the previous match. Possessive
# quantifiers keep matching linear and avoid stack growth on malformed or very long lines.
_NEXT_FIELD = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'

# Numeric formats of input fields. Nine digits always fit in a 32-bit integer.
COUNT_FORMAT = r"\A-?[0-9]{1,9}\z"
MINUTES_FORMAT = r"\A-?[0-9]{1,9}(?:\.[0-9]+)?\z"
NUMBER_FORMAT = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
_INTEGER_FORMAT = r"\A-?[0-9]+\z"
_DECIMAL_FORMAT = r"\A-?[0-9]+\.[0-9]+\z"

# From narrowest to widest: each type holds every value of those before it.
FIELD_TYPES = ["int", "bigint", "double", "string"]


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, keeping quotes and stopping at the first malformed field."""
    return regexp_extract_all(concat(line, lit(",")), lit(_NEXT_FIELD), 1)


def is_fully_parsed(fields: Column, line: Column) -> Column:
    """Check whether `split_fields` consumed the entire line, meaning its quoting is valid."""
    return array_join(fields, ",") == line


def unquoted(field: Column) -> Column:
    """Unquote and unescape a field returned by `split_fields`."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def extract_field_values(fields: Column, positions: Column) -> Column:
    """Extract the field values at the given 1-based positions; null if missing or empty.

    Uses a single loop because one expression per position would generate a method too large for
    the JVM to compile, making parsing several times slower.
    """
    selected_fields = transform(
        positions, lambda position: try_element_at(fields, position)
    )
    return transform(
        selected_fields, lambda field: when(~field.isin("", '""'), unquoted(field))
    )


def narrowest_type(value: Column) -> Column:
    """Return the `FIELD_TYPES` index of the narrowest type that fits a value, or null if empty."""
    integer_type = (
        when(value.try_cast("int").isNotNull(), FIELD_TYPES.index("int"))
        .when(value.try_cast("bigint").isNotNull(), FIELD_TYPES.index("bigint"))
        .otherwise(FIELD_TYPES.index("double"))
    )
    return (
        when(value.rlike(_INTEGER_FORMAT), integer_type)
        .when(value.rlike(_DECIMAL_FORMAT), FIELD_TYPES.index("double"))
        .when(value != "", FIELD_TYPES.index("string"))
    )


def canonical_number(value: Column) -> Column:
    """Normalize leading zeros, trailing decimal zeros and negative zero; keep non-numeric text."""
    normalized = regexp_replace(
        value, r"\A(-?)0*([0-9]+)(?:\.0+|(\.[0-9]*[1-9])0*)?\z", "$1$2$3"
    )
    return when(normalized == "-0", "0").otherwise(normalized)


def lossless_cast(text: Column, data_type: DataType) -> Column:
    """Cast text to the given type, returning null if the value cannot be represented exactly.

    Exports format counts with decimals, such as `89.00`, so these are accepted as integers.
    """
    if isinstance(data_type, IntegralType):
        text = when(text.contains("."), regexp_replace(text, r"\.0*\z", "")).otherwise(
            text
        )
    return text.try_cast(data_type)
