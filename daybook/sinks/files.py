"""Writers for the job's outputs.

Every output is a folder of part files written in ``overwrite`` mode, so a rerun replaces it
whole and an empty result still leaves a header-only CSV (no stale rejects from an older run).
Small outputs bounded by the calendar (daily revenue, the one-row report) are written as one
part; rejects keep the data's parallelism.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _as_text_for_csv(df: DataFrame, money: tuple[str, ...] = ()) -> DataFrame:
    """Format money as fixed two-place text (no exponent) and keep other columns typed."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name in money and isinstance(field.dataType, DoubleType):
            c = F.format_string("%.2f", c).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def write_csv(
    df: DataFrame, path: str, money: tuple[str, ...] = (), single_part: bool = False, order: str | None = None
) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header (written even when empty).

    ``order`` names a column by which the rows of each part are sorted just before they are written.
    """
    out = _as_text_for_csv(df, money)
    if single_part:
        out = out.repartition(1)
    if order:
        out = out.sortWithinPartitions(order)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def write_json(df: DataFrame, path: str, single_part: bool = True) -> None:
    """Overwrite ``path`` with ``df`` as JSON lines."""
    out = df.coalesce(1) if single_part else df
    out.write.mode("overwrite").option("timestampFormat", TIMESTAMP_FORMAT).json(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, dynamic: bool = False) -> None:
    """Write ``df`` as Parquet; with ``dynamic`` only the partitions present in ``df`` are replaced."""
    writer = df.write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_csv(spark, path: str, schema: str) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` back with its schema."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("positiveInf", "Infinity")
        .option("negativeInf", "-Infinity")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .schema(schema)
        .csv(path)
    )

