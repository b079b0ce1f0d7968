"""A batch of landed lines and every frame the job derives from it.

A batch is a set of order lines and item lines, each one row per ``(src_file, line_no)``.
:class:`Job` builds the job's frames on top of it lazily: cleaned lines, current order
versions, tagged orders and items, completed lines, per-order and daily revenue. Each query
takes the frames it needs; Catalyst prunes the rest, so asking for daily revenue never
computes a column that only the rejects need.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.exact import parts_value
from daybook.functions.text import clean_text
from daybook.operators import clean, dedup, revenue, validate
from daybook.operators.skew import DEFAULT_MAX_KEYS, DEFAULT_MIN_ROWS, hot_keys
from daybook.sinks.files import write_parquet
from daybook.sources.headers import good_files
from daybook.sources.landing import Landing, distinct_lines


@dataclass(frozen=True)
class Batch:
    """Distinct raw order and item lines of one batch."""

    order_lines: DataFrame
    item_lines: DataFrame
    # Raw item lines before collapsing copies; only used to find hot order ids cheaply.
    raw_item_rows: DataFrame | None = None


def full_history_batch(landing: Landing) -> Batch:
    """Every line of every file whose header passes, copies collapsed.

    Lines of failing files are left out (not rejected). The semi join against the good-file
    list shuffles nothing when that list is small enough for the optimizer to broadcast.
    """
    good = good_files(landing.files)
    orders = distinct_lines(landing.order_rows.join(good, "src_file", "left_semi"))
    items = distinct_lines(landing.item_rows.join(good, "src_file", "left_semi"))
    return Batch(orders, items, landing.item_rows)


def run_date_batch(landing: Landing, run_date: str) -> Batch:
    """Every line of the files of one run date, copies collapsed.

    The run-date filter is pushed to the Parquet scans of the line tables; callers check the
    run's inputs first (see :func:`daybook.plans.daily_job.check_run`).
    """
    orders = landing.order_rows.where(F.col("run_date") == F.lit(run_date))
    items = landing.item_rows.where(F.col("run_date") == F.lit(run_date))
    return Batch(distinct_lines(orders), distinct_lines(items), items)


@dataclass
class Job:
    """The job's frames over one batch, built lazily and shared between outputs.

    ``scope`` lists columns that split the batch into independent runs: with
    ``("run_date",)`` every run date is deduplicated, validated and summed on its own, all in
    one distributed job, exactly as if each run date's job ran separately.

    Skew: by default the item-to-order join relies on adaptive execution, which splits an
    oversized join partition (such as one holding a standing order's lines) into several
    tasks at runtime without an extra pass. ``split_hot_keys`` adds an explicit split: one
    cheap pass counts lines per order id and the heaviest ids (at least ``hot_min_rows``
    lines, at most ``hot_max_keys`` ids) join by a bounded broadcast instead of a shuffle.
    """

    batch: Batch
    scope: tuple[str, ...] = ()
    split_hot_keys: bool = False
    hot_min_rows: int = DEFAULT_MIN_ROWS
    hot_max_keys: int = DEFAULT_MAX_KEYS

    def staged(self, folder: str) -> Job:
        """This job with its tagged rows written to ``folder`` once, for several outputs to read."""
        job = replace(self)
        for name in ("tagged_orders", "tagged_items"):
            rows = getattr(job, name)
            write_parquet(rows, f"{folder}/{name}")
            setattr(job, name, rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}"))
        return job

    @cached_property
    def clean_orders(self) -> DataFrame:
        return clean.clean_orders(self.batch.order_lines)

    @cached_property
    def clean_items(self) -> DataFrame:
        return clean.clean_items(self.batch.item_lines)

    @cached_property
    def latest(self) -> DataFrame:
        return dedup.latest_order_versions(self.clean_orders, self.scope)

    @cached_property
    def tagged_orders(self) -> DataFrame:
        return validate.tag_orders(self.latest)

    @cached_property
    def rejected_orders(self) -> DataFrame:
        return self.tagged_orders.where(F.col(validate.REASON).isNotNull())

    @cached_property
    def valid_orders(self) -> DataFrame:
        """Valid current versions with every cleaned column (customer, channel, ...)."""
        return self.tagged_orders.where(
            F.col(validate.REASON).isNull() & F.col("order_id").isNotNull()
        )

    @cached_property
    def valid_keys(self) -> DataFrame:
        return validate.valid_order_keys(self.tagged_orders, self.scope)

    @cached_property
    def hot_order_ids(self) -> DataFrame | None:
        raw = self.batch.raw_item_rows
        if raw is None or not self.split_hot_keys:
            return None
        keys = raw.select(*self.scope, clean_text(F.col("order_id")).alias("order_id"))
        return hot_keys(keys, [*self.scope, "order_id"], self.hot_min_rows, self.hot_max_keys)

    @cached_property
    def tagged_items(self) -> DataFrame:
        return validate.tag_items(self.clean_items, self.valid_keys, self.hot_order_ids, self.scope)

    @cached_property
    def rejected_items(self) -> DataFrame:
        return self.tagged_items.where(F.col(validate.REASON).isNotNull())

    @cached_property
    def valid_items(self) -> DataFrame:
        return self.tagged_items.where(F.col(validate.REASON).isNull())

    @cached_property
    def completed_lines(self) -> DataFrame:
        return revenue.completed_lines(self.tagged_items)

    @cached_property
    def per_order_parts(self) -> DataFrame:
        return revenue.revenue_per_order_parts(self.completed_lines, self.scope)

    @cached_property
    def per_order(self) -> DataFrame:
        return self.per_order_parts.select(
            *self.scope,
            "order_date", "order_id", parts_value("total").alias("order_total"), "items"
        )

    @cached_property
    def daily(self) -> DataFrame:
        return revenue.daily_revenue(self.per_order_parts, self.scope)
