"""Quarantine rejected rows so that they can be corrected and resubmitted."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from tunetally.schemas import EXPORT_TABLES
from tunetally.sources.dataset import Append

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def quarantine_rows(job: str, source_table: str, validated_df: DataFrame) -> DataFrame:
    """Return the rejected rows (non-null `reason`), with their source columns serialized as JSON."""
    available_columns = validated_df.columns
    source_columns = [
        name
        for name in EXPORT_TABLES[source_table].columns
        if name in available_columns
    ]
    return validated_df.filter(col("reason").isNotNull()).select(
        lit(job).alias("job"),
        lit(source_table).alias("source_table"),
        "reason",
        to_json(struct(*source_columns), _JSON_OPTIONS).alias("row_json"),
    )


def quarantine(job: str, source_table: str, validated_df: DataFrame) -> Append:
    """Return an `Append` that adds the rejected rows (non-null `reason`) to the quarantine table."""
    return Append("quarantine", quarantine_rows(job, source_table, validated_df))
