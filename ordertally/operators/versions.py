"""Versioned batch views: newest version per key, day rollups and stale keys.

Every publish run appends one row per key it computed, stamped with
``updated_at`` and an increasing ``run_id``. The current row of a key is the
one with the greatest ``(updated_at, run_id)``; versions replace each other
and never add up. The newest version is picked with a grouped ``max_by``,
which aggregates map-side instead of sorting every key's history.
"""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertally.schema import ViewSpec


# Above every run id.
RUN_ID_RANGE = decimal.Decimal(1 << 63)


def version_order(updated_at: str = "updated_at", run_id: str = "run_id"):
    """One number that orders versions like (updated_at, run_id), to the microsecond and for any run id.

    A single fixed-width ordering keeps the newest-version pick in a hash
    aggregate instead of a sort aggregate.
    """
    micros = F.unix_micros(F.col(updated_at)).cast("decimal(18,0)")
    return (micros * F.lit(RUN_ID_RANGE) + F.col(run_id).cast("decimal(19,0)")).cast("decimal(38,0)")


def latest_version(view: DataFrame, keys: tuple[str, ...] | list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``updated_at``, then ``run_id``.

    Rows stored twice are the same version and give one row. Each value
    column is picked with ``max_by`` on the same ordering, so all of them
    come from the newest row.
    """
    others = [c for c in view.columns if c not in keys]
    ordered = view.withColumn("_version", version_order())
    return ordered.groupBy(*keys).agg(*[F.max_by(c, "_version").alias(c) for c in others])


def version_spans(view: DataFrame, spec: ViewSpec, days: DataFrame) -> DataFrame:
    """All versions of the distinct ``days``, with the seconds ``_from`` and ``_until`` when each was current.

    A version is current from the second of its ``updated_at`` until its key's next one.
    """
    asked = view.join(days, "day", "left_semi").withColumn("_from", F.unix_seconds("updated_at"))
    following = Window.partitionBy(*spec.keys).orderBy("updated_at", "run_id")
    return asked.withColumn("_until", F.lead("_from").over(following))


def versions_at(view: DataFrame, spec: ViewSpec, moments: DataFrame) -> DataFrame:
    """The rows of ``view`` that were current at each of the distinct ``moments`` (day, at_s), with at_s."""
    valid = version_spans(view, spec, moments.select("day").distinct())
    met = valid.join(moments, "day").where("_from <= at_s and (_until is null or _until > at_s)")
    return met.drop("_from", "_until")


def view_rollup(view: DataFrame, spec: ViewSpec, day: dt.date) -> DataFrame:
    """Sum the current rows of one day by the view's second key column."""
    current = latest_version(view, spec.keys).where(F.col("day") == F.lit(day))
    return current.groupBy(spec.dim).agg(
        *[
            (F.sum(m).cast("double") if m == "revenue" else F.sum(m).cast("long")).alias(m)
            for m in spec.measures
        ]
    )


def stale_view_keys(view: DataFrame, spec: ViewSpec) -> DataFrame:
    """Current rows older than the newest run that published anything for their day.

    Such rows are left behind by upserts: a newer run covered the day but did
    not recompute this key.
    """
    newest = view.groupBy("day").agg(F.max("run_id").alias("newest_run_id"))
    current = latest_version(view, spec.keys)
    return (
        current.join(newest, "day")
        .where(F.col("run_id") < F.col("newest_run_id"))
        .select(
            F.lit(spec.table).alias("view"),
            "day",
            F.col(spec.dim).cast("string").alias("key"),
            F.col("run_id").alias("current_run_id"),
            "newest_run_id",
        )
    )


def view_drift(stored_current: DataFrame, fresh: DataFrame, spec: ViewSpec) -> DataFrame:
    """Compare the current view with a fresh recompute, key by key.

    Keys whose measures are equal on both sides are left out. ``status`` is
    ``added`` (fresh only), ``stale`` (stored only) or ``changed``.
    """
    s = stored_current.select(
        *spec.keys, *[F.col(m).alias(f"stored_{m}") for m in spec.measures], F.lit(True).alias("_s")
    )
    f = fresh.select(
        *spec.keys, *[F.col(m).alias(f"fresh_{m}") for m in spec.measures], F.lit(True).alias("_f")
    )
    joined = s.join(f, list(spec.keys), "full_outer")
    differs = F.lit(False)
    for m in spec.measures:
        differs = differs | ~F.col(f"stored_{m}").eqNullSafe(F.col(f"fresh_{m}"))
    status = (
        F.when(F.col("_s").isNull(), "added").when(F.col("_f").isNull(), "stale").otherwise("changed")
    )
    cols = []
    for m in spec.measures:
        cols += [f"stored_{m}", f"fresh_{m}"]
    return joined.where(F.col("_s").isNull() | F.col("_f").isNull() | differs).select(
        *spec.keys, *cols, status.alias("status")
    )
