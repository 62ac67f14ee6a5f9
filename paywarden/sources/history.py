"""Read transaction history for training, regardless of which system wrote it."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden.schemas import ARCHIVE_FIELDS, ARCHIVE_SCHEMA
from paywarden.sources.tables import empty_dataframe

_METADATA_COLUMN_TYPES = {"processing_time": "timestamp", "date_partition": "date"}


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive or snapshot at `path` and conform it to ARCHIVE_SCHEMA. The source is not modified.

    A field may be stored under its column name or its message field name, and this may vary between files.
    Raises ValueError if neither exists, since reading the field as nulls would silently train an incorrect model.
    Metadata columns are null for snapshots. A directory without data files yields an empty DataFrame.
    """
    try:
        raw_df = spark.read.parquet(path, mergeSchema=True)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return empty_dataframe(spark, ARCHIVE_SCHEMA)
    source_columns = {
        field: sorted({field.column, field.name} & set(raw_df.columns))
        for field in ARCHIVE_FIELDS
    }
    if missing := [
        " or ".join(dict.fromkeys(field[:2]))
        for field, names in source_columns.items()
        if not names
    ]:
        raise ValueError(f"the history in {path} lacks: {', '.join(missing)}")
    columns = [
        F.coalesce(*names).cast(field.type).alias(field.column)
        for field, names in source_columns.items()
    ]
    history_df = raw_df.withColumns(
        {
            name: F.lit(None)
            for name in _METADATA_COLUMN_TYPES
            if name not in raw_df.columns
        }
    )
    return history_df.select(
        *columns,
        *[F.col(name).cast(dtype) for name, dtype in _METADATA_COLUMN_TYPES.items()],
    )
