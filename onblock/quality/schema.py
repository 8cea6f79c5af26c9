"""Validate a table's schema against its declared schema."""

from pyspark.sql.types import StructType

from onblock.schemas import SchemaError


def diff_schemas(actual: StructType, expected: StructType) -> list[str]:
    """Return a message for each missing, extra or mistyped column. Column order is ignored."""
    actual_types, expected_types = (
        {field.name: field.dataType.simpleString() for field in schema}
        for schema in (actual, expected)
    )
    return [
        f"{name} is {actual_types.get(name, 'absent')} but should be {expected_types.get(name, 'absent')}"
        for name in expected_types | actual_types
        if actual_types.get(name) != expected_types.get(name)
    ]


def require_schema(table: str, actual: StructType, expected: StructType) -> None:
    """Raise `SchemaError` unless the table has exactly the expected columns and types."""
    differences = diff_schemas(actual, expected)
    if differences:
        raise SchemaError(f"{table}: {'; '.join(differences)}")
