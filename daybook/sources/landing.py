"""The landing zone: delivered files and the raw lines loaded from them.

Four tables describe it, each a Parquet table in one folder:

* ``landing_files``: one row per file delivery (name, kind, run date, header line, arrival).
* ``order_rows`` and ``order_item_rows``: one row per data line of an orders or order-items
  file, every field still raw text. A re-delivered file repeats its lines exactly, so rows
  equal in ``(src_file, line_no)`` are copies and count once.
* ``run_requests``: requested runs of the daily job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_KEY = ["src_file", "line_no"]

ORDER_FILE_COLUMNS = ["order_id", "customer_id", "order_date", "status", "ingested_at", "channel", "note"]
ITEM_FILE_COLUMNS = ["item_id", "order_id", "product_id", "quantity", "unit_price", "ingested_at"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landing table stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Landing:
    """The four landing tables of one folder."""

    files: DataFrame
    order_rows: DataFrame
    item_rows: DataFrame
    run_requests: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Landing":
        return cls(
            files=read_table(spark, folder, "landing_files"),
            order_rows=read_table(spark, folder, "order_rows"),
            item_rows=read_table(spark, folder, "order_item_rows"),
            run_requests=read_table(spark, folder, "run_requests"),
        )


def distinct_lines(rows: DataFrame) -> DataFrame:
    """One row per ``(src_file, line_no)``: re-delivered copies collapse, repeats inside a file stay.

    Copies are identical rows, so keeping any one of them is exact. The shuffle is keyed by
    the line, which spreads evenly however skewed the order ids are. Deduplicating on the key
    (rather than on whole rows) also stops the optimizer from pushing predicates on cleaned
    values below this point, so cleaning runs once per line after the shuffle, in parallel,
    instead of being copied into filters evaluated during the scan.
    """
    return rows.dropDuplicates(LINE_KEY)


def shop_of(src_file_col) -> F.Column:
    """The upstream shop: the part of ``src_file`` before the first '/'."""
    return F.substring_index(src_file_col, "/", 1)
