"""Column expressions for strings."""

from pyspark.sql import Column
from pyspark.sql.functions import col, sha2, struct, to_json, trim, upper


def standardized(text: Column | str) -> Column:
    """Uppercase the text and trim surrounding spaces, preserving tabs and inner spaces."""
    return upper(trim(text))


def row_digest(*columns: Column | str) -> Column:
    """Return a SHA-256 hex digest of column names and values, distinguishing null from empty."""
    return sha2(to_json(struct(*columns)), 256)


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
