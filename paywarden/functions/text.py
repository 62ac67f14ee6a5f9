"""Column expressions for strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_text(text: Column | str) -> Column:
    """Check that `text` is not null, empty or whitespace-only. A non-breaking space counts as text."""
    return F.coalesce(F.rlike(text, F.lit(r"\P{javaWhitespace}")), F.lit(False))


def text_or_default(column_name: str, fallback: Column) -> Column:
    """Return the column's value unchanged, or `fallback` if it is blank."""
    return F.when(has_text(column_name), F.col(column_name)).otherwise(fallback)


def deterministic_id(*parts: Column | str) -> Column:
    """Hash `parts` into a UUID-formatted id, so a retried task generates the same id."""
    digest = F.md5(F.concat_ws("|", *parts))
    for dash_position in (9, 14, 19, 24):
        digest = F.overlay(digest, F.lit("-"), dash_position, 0)
    return digest
