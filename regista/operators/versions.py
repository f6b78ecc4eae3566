"""Type-2 history: comparing incoming records with open versions, closing and stamping versions.

Incoming records are one row per company and period (``snapshot_dedupe``). The history holds
one row per company version; only its open rows (ending on the open date) ever change, so
every operator here joins the open rows alone and passes closed rows through untouched.

Open versions are summarised per company as a count and the smallest and largest attribute
struct: all open rows equal an incoming record exactly when both extremes equal it. That turns
"compare with each open version" into a one-row-per-key join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regista.layout import (
    ATTRIBUTES,
    BUSINESS_COLUMNS,
    END,
    FIRST_START,
    HISTORY_COLUMNS,
    KEY,
    OPEN_END,
    PERIOD,
    RUN,
    START,
)
from regista.functions import month_start
from regista.operators.records import attributes_struct


def is_open() -> Column:
    return F.col(END) == F.lit(OPEN_END)


def current_versions(history: DataFrame) -> DataFrame:
    """Open rows of the history (ending on the open date), business columns and interval."""
    return history.filter(is_open()).select(*BUSINESS_COLUMNS, START, END)


def open_summary(history: DataFrame) -> DataFrame:
    """Per company with open rows: n_open, and the smallest and largest open attribute structs."""
    attrs = attributes_struct()
    return history.filter(is_open()).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_open"),
        F.min(attrs).alias("open_min"),
        F.max(attrs).alias("open_max"),
    )


def equals_all_open() -> Column:
    """True when the row's attributes equal every open version of its key (null equals null)."""
    attrs = attributes_struct()
    return attrs.eqNullSafe(F.col("open_min")) & attrs.eqNullSafe(F.col("open_max"))


def classify_period(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Incoming records of one period with ``kind``: new, changed or same, and ``n_open``.

    New: no open version. Changed: some open version differs. Same: all open versions equal.
    """
    joined = incoming.join(open_summary(history), KEY, "left")
    kind = (
        F.when(F.col("n_open").isNull(), F.lit("new"))
        .when(equals_all_open(), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return joined.withColumn("kind", kind).drop("open_min", "open_max")


def new_keys(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Incoming records whose company has no open version."""
    return incoming.join(history.filter(is_open()).select(KEY), KEY, "left_anti").select("period", *BUSINESS_COLUMNS)


def matched_keys(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Each incoming record paired with each open version of its company, and whether they are equal."""
    open_rows = history.filter(is_open()).select(KEY, F.col(START).alias("open_start"), attributes_struct().alias("o"))
    pairs = incoming.select(KEY, attributes_struct().alias("n")).join(open_rows, KEY, "inner")
    return pairs.select(KEY, "open_start", F.col("n").eqNullSafe(F.col("o")).alias("is_equal"))


def changed_rows(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Incoming records that differ from at least one open version of their company."""
    return classify_period(incoming, history).filter(F.col("kind") == "changed").select("period", *BUSINESS_COLUMNS)


def absent_keys(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Companies with open versions and no incoming record, with their number of open rows."""
    return open_summary(history).join(incoming.select(KEY), KEY, "left_anti").select(KEY, "n_open")


def close_versions(history: DataFrame, changed: DataFrame, period: int) -> DataFrame:
    """The history with the open rows of changed companies ending the day before ``period`` starts."""
    close_on = F.date_sub(month_start(F.lit(period)), 1)
    keys = changed.select(KEY).distinct().withColumn("__close", F.lit(True))
    opened = history.filter(is_open()).join(keys, KEY, "left")
    closed_now = opened.withColumn(END, F.when(F.col("__close"), close_on).otherwise(F.col(END))).drop("__close")
    return history.filter(~is_open()).select(*HISTORY_COLUMNS).unionByName(closed_now.select(*HISTORY_COLUMNS))


def stamp_versions(new: DataFrame, changed: DataFrame, period: int, run_id: int) -> DataFrame:
    """Version rows a period adds: new companies from 1900-01-01, changed ones from the month start."""
    def stamp(df: DataFrame, kind: str, start: Column) -> DataFrame:
        return df.select(
            *BUSINESS_COLUMNS,
            start.alias(START),
            F.lit(OPEN_END).alias(END),
            F.lit(run_id).cast("long").alias(RUN),
            F.lit(period).cast("int").alias(PERIOD),
            F.lit(kind).alias("kind"),
        )
    return stamp(new, "new", F.lit(FIRST_START)).unionByName(
        stamp(changed, "changed", month_start(F.lit(period)))
    )


def append_versions(incoming: DataFrame, history: DataFrame, period: int, run_id: int) -> DataFrame:
    """The history after one period: changed companies' open rows closed, new versions added."""
    classified = classify_period(incoming.filter(F.col("period") == period), history)
    new = classified.filter(F.col("kind") == "new")
    changed = classified.filter(F.col("kind") == "changed")
    stamped = stamp_versions(new, changed, period, run_id).drop("kind")
    return close_versions(history, changed, period).unionByName(stamped)


# ---------------------------------------------------------------------------------------------
# Many periods in one pass.


def classify_periods(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Incoming records of many periods classified as if applied one period after another.

    A company's first incoming record is compared with its open versions in ``history``; every
    later record with the record before it, since after any period the company's open state
    equals its last incoming record. Both inputs are shuffled once on the key; the window runs
    on the join's partitioning, and a company holds at most one record per period, so no
    group grows with the data.

    Adds ``kind`` (new, changed, same), ``n_open`` (open rows before the first record) and
    ``is_first``.
    """
    joined = incoming.join(open_summary(history), KEY, "left")
    by_key = Window.partitionBy(KEY).orderBy("period")
    attrs = attributes_struct()
    prev = F.lag(attrs).over(by_key)
    kind = (
        F.when(
            prev.isNull(),
            F.when(F.col("n_open").isNull(), F.lit("new")).when(equals_all_open(), F.lit("same")).otherwise(F.lit("changed")),
        )
        .when(attrs.eqNullSafe(prev), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return joined.withColumn("kind", kind).withColumn("is_first", prev.isNull()).drop("open_min", "open_max")


def walk_periods(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Stored open rows and incoming records of many periods, walked per company in period order.

    The stored open rows (as period 0, ``__stored`` true) and the incoming records are
    shuffled once on the key and ordered by period in one window. A company's first record is
    compared with all its stored open rows, every later record with the record before it, as
    period-by-period application would. Adds ``__kind`` (new, changed, same; null for stored
    rows), ``__start`` (start of the version a record opens), ``__next_start`` (start of the
    company's next version) and ``__closes`` (stored rows or earlier versions a change closes).
    Extra incoming columns pass through.
    """
    stored = history.filter(is_open()).select(*HISTORY_COLUMNS, F.lit(0).alias("period"), F.lit(True).alias("__stored"))
    records = incoming.select("*", F.lit(False).alias("__stored"))
    rows = stored.unionByName(records, allowMissingColumns=True)

    by_key = Window.partitionBy(KEY).orderBy("period")
    whole = by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    later = by_key.rowsBetween(1, Window.unboundedFollowing)
    attrs = attributes_struct()
    stored_attrs = F.when(F.col("__stored"), attrs)
    n_open = F.count(stored_attrs).over(whole)
    same_as_stored = attrs.eqNullSafe(F.min(stored_attrs).over(whole)) & attrs.eqNullSafe(F.max(stored_attrs).over(whole))
    prev_stored = F.lag("__stored").over(by_key)
    first = prev_stored.isNull() | prev_stored
    kind = (
        F.when(F.col("__stored"), F.lit(None))
        .when(first, F.when(n_open == 0, F.lit("new")).when(same_as_stored, F.lit("same")).otherwise(F.lit("changed")))
        .when(attrs.eqNullSafe(F.lag(attrs).over(by_key)), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    start = (
        F.when(F.col("__kind") == "new", F.lit(FIRST_START))
        .when(F.col("__kind") == "changed", month_start(F.col("period")))
    )
    walked = rows.withColumn("__kind", kind).withColumn("__n_open", n_open).withColumn("__start", start)
    versions_before = F.count("__start").over(earlier)
    closes = F.when(F.col("__kind") == "changed", F.when(versions_before == 0, F.col("__n_open")).otherwise(F.lit(1)))
    return walked.withColumn("__next_start", F.min("__start").over(later)).withColumn("__closes", closes)


def apply_periods(incoming: DataFrame, history: DataFrame, run_id: Column) -> DataFrame:
    """The history after applying every period of ``incoming`` in ascending order.

    Equal to applying ``append_versions`` period by period, computed in one pass
    (``walk_periods``): each new version ends the day before the company's next version
    starts, and the stored open rows end the day before the first one. Closed rows are never
    shuffled. ``run_id`` is an expression over ``period``.
    """
    walked = walk_periods(incoming, history)
    kept = walked.filter(F.col("__stored") | F.col("__start").isNotNull()).select(
        *BUSINESS_COLUMNS,
        F.when(F.col("__stored"), F.col(START)).otherwise(F.col("__start")).alias(START),
        F.coalesce(F.date_sub(F.col("__next_start"), 1), F.when(F.col("__stored"), F.col(END)), F.lit(OPEN_END)).alias(END),
        F.when(F.col("__stored"), F.col(RUN)).otherwise(run_id.cast("long")).alias(RUN),
        F.when(F.col("__stored"), F.col(PERIOD)).otherwise(F.col("period").cast("int")).alias(PERIOD),
    )
    return history.filter(~is_open()).select(*HISTORY_COLUMNS).unionByName(kept)


def replaced_pairs(classified: DataFrame, history: DataFrame) -> DataFrame:
    """For every changed record: (period, nu_cuit, n, o) with ``o`` each version it replaces.

    A first change replaces the distinct stored open rows of its company; a later one replaces the
    record before it. Pairs per company are bounded by its open rows. ``classified``, which can be
    costly to compute, is gone through once.
    """
    by_key = Window.partitionBy(KEY).orderBy("period")
    with_prev = classified.withColumn("__prev", F.lag(attributes_struct()).over(by_key))
    open_rows = history.filter(is_open()).groupBy(KEY).agg(F.collect_set(attributes_struct()).alias("__open"))
    changed = with_prev.filter(F.col("kind") == "changed").join(open_rows, KEY, "left")
    replaced = F.when(F.col("is_first"), F.col("__open")).otherwise(F.array("__prev"))
    return changed.select("period", KEY, attributes_struct().alias("n"), F.explode(replaced).alias("o"))


def attribute_changes(pairs: DataFrame) -> DataFrame:
    """Per period and attribute, the changed companies differing from at least one replaced version."""
    differs = [
        F.bool_or(~F.col(f"n.{a}").eqNullSafe(F.col(f"o.{a}"))).alias(a) for a in ATTRIBUTES
    ]
    per_key = pairs.groupBy("period", KEY).agg(*differs)
    stacked = per_key.select(
        "period",
        F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("d")) for a in ATTRIBUTES])).alias("x"),
    )
    return stacked.groupBy("period", F.col("x.attribute").alias("attribute")).agg(
        F.count_if(F.col("x.d")).alias("n_changed")
    )
