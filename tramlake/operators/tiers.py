"""Retention, merging and reconciliation across the hot and archive storage tiers."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import batched, chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tramlake.functions.clock import iso_week, iso_year, week_bucket, week_start
from tramlake.functions.transit import week_label
from tramlake.schemas import POSITION_KEY, POSITIONS

RETENTION_WEEKS = 2

_MAX_DAY_RANGES = 16
_VALUE_COLUMNS_SQL = ", ".join(name for name in POSITIONS if name not in POSITION_KEY)


def get_week_start(day: date) -> date:
    """Return the Monday of the week containing ``day``."""
    return day - timedelta(days=day.weekday())


def week_starts_between(first_day: date, last_day: date) -> list[date]:
    """Return each Monday from the week of ``first_day`` through the week of ``last_day``."""
    first = get_week_start(first_day)
    last = get_week_start(last_day)
    if last < first:
        raise ValueError(f"the week of {last_day} lies before that of {first_day}")
    return [first + timedelta(days) for days in range(0, (last - first).days + 1, 7)]


def first_retained_week(as_of: date, retention_weeks: int = RETENTION_WEEKS) -> date:
    """Return the retention cutoff; weeks starting before this Monday have expired."""
    if retention_weeks < 0:
        raise ValueError("retention must not be negative")
    return get_week_start(as_of) - timedelta(weeks=retention_weeks)


def week_catalog(
    positions: DataFrame, as_of: date, retention_weeks: int = RETENTION_WEEKS
) -> DataFrame:
    """List each week's bounds, labels, row count and expiry status as a dry run of archiving."""
    return (
        positions.groupBy(week_start().alias("monday"))
        .count()
        .select(*week_bucket("monday"), "count")
        .select(
            "week_start",
            "week_end",
            "iso_year",
            "iso_week",
            *week_label(),
            col("count").alias("row_count"),
            (col("week_start") < first_retained_week(as_of, retention_weeks)).alias(
                "expired"
            ),
        )
    )


def build_archive_report(
    hot_before: DataFrame,
    hot_after: DataFrame,
    archive_after: DataFrame,
    as_of: date,
    retention_weeks: int = RETENTION_WEEKS,
) -> DataFrame:
    """Return weekly counts of the rows moved by an archive run and the rows now in each tier."""
    return (
        hot_before.selectExpr("timestamp", "'before' AS seen")
        .unionByName(hot_after.selectExpr("timestamp", "'hot' AS seen"))
        .unionByName(archive_after.selectExpr("timestamp", "'archive' AS seen"))
        .withColumn("week_start", week_start())
        .groupBy("week_start")
        .agg(
            iso_year("week_start").alias("iso_year"),
            iso_week("week_start").alias("iso_week"),
            (col("week_start") < first_retained_week(as_of, retention_weeks)).alias(
                "expired"
            ),
            expr("count_if(seen = 'before') - count_if(seen = 'hot') AS exported_rows"),
            expr("count_if(seen = 'archive') AS archive_rows"),
            expr("count_if(seen = 'hot') AS hot_rows"),
        )
    )


def _day_ranges(days: list[int]) -> list[tuple[int, int]]:
    """Group sorted days into at most ``_MAX_DAY_RANGES`` half-open ranges at the widest gaps."""
    gaps = [(prev + 1, curr) for prev, curr in pairwise(days) if curr > prev + 1]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_DAY_RANGES - 1]
    )
    bounds = [days[0], *chain(*widest_gaps), days[-1] + 1] if days else []
    return list(batched(bounds, 2))


def overlapping_days_filter(hot: DataFrame, archive: DataFrame) -> Column:
    """Build a predicate covering the dates present in both tiers, where keys can be duplicated.

    The archive spans years but overlaps the hot table on only a few days, so this filter excludes
    most rows from the join. Using timestamp ranges enables predicate pushdown. The collected list
    is bounded by the number of calendar days, not by data volume.
    """
    day = "CAST(timestamp AS date) AS day"
    overlapping_days = (
        hot.selectExpr(day, "true AS is_hot")
        .unionByName(archive.selectExpr(day, "false AS is_hot"))
        .groupBy("day")
        .agg(expr("min(is_hot) <> max(is_hot) AS in_both"))
        .filter("in_both")
        .selectExpr("unix_date(day) AS number")
    )
    midnight = "CAST(date_from_unix_date({}) AS timestamp_ntz)".format
    ranges = _day_ranges(sorted(row.number for row in overlapping_days.collect()))
    predicates = [
        f"timestamp >= {midnight(a)} AND timestamp < {midnight(b)}" for a, b in ranges
    ]
    return expr(" OR ".join(predicates) or "false")


def merge_tiers(hot: DataFrame, archive: DataFrame) -> DataFrame:
    """Union the tiers, deduplicating across them on ``(id, timestamp)`` and preferring hot rows."""
    in_overlap = overlapping_days_filter(hot, archive)
    hot_keys = hot.filter(in_overlap).select(*POSITION_KEY)
    archive_only = archive.filter(in_overlap).join(hot_keys, POSITION_KEY, "left_anti")
    return hot.unionByName(archive_only).unionByName(archive.filter(~in_overlap))


def history_between(
    hot: DataFrame, archive: DataFrame, start: date, end: date
) -> DataFrame:
    """Return rows in ``[start, end)`` with ``tier`` set to ``hot``, ``archive`` or ``both``."""
    in_range = (
        f"timestamp >= TIMESTAMP_NTZ '{start}' AND timestamp < TIMESTAMP_NTZ '{end}'"
    )
    hot_rows = hot.filter(in_range).selectExpr(
        *POSITION_KEY, f"struct({_VALUE_COLUMNS_SQL}) AS hot"
    )
    cold_rows = archive.filter(in_range).selectExpr(
        *POSITION_KEY, f"struct({_VALUE_COLUMNS_SQL}) AS cold"
    )
    tier = "CASE WHEN cold IS NULL THEN 'hot' WHEN hot IS NULL THEN 'archive' ELSE 'both' END"
    return (
        hot_rows.join(cold_rows, POSITION_KEY, "full")
        .selectExpr(*POSITION_KEY, "coalesce(hot, cold) AS kept", f"{tier} AS tier")
        .select(*POSITION_KEY, "kept.*", "tier")
        .select(*POSITIONS, "tier")
    )


def reconcile_archive(hot: DataFrame, archive: DataFrame) -> DataFrame:
    """Count identical, differing and unmatched rows per week and flag ``safe_to_drop`` weeks."""
    in_overlap = overlapping_days_filter(hot, archive)
    hot_rows = hot.filter(in_overlap).selectExpr(
        *POSITION_KEY, f"struct({_VALUE_COLUMNS_SQL}) AS hot"
    )
    cold_rows = archive.filter(in_overlap).selectExpr(
        *POSITION_KEY, f"struct({_VALUE_COLUMNS_SQL}) AS cold"
    )
    matched_rows = hot_rows.join(cold_rows, POSITION_KEY).selectExpr(
        "timestamp", "if(hot = cold, 'identical', 'different') AS kind"
    )
    kinds = ["hot", "archive", "identical", "different"]
    return (
        hot.selectExpr("timestamp", "'hot' AS kind")
        .unionByName(archive.selectExpr("timestamp", "'archive' AS kind"))
        .unionByName(matched_rows)
        .groupBy(week_start().alias("week_start"))
        .agg(*(expr(f"count_if(kind = '{kind}') AS {kind}") for kind in kinds))
        .selectExpr(
            "week_start",
            "hot - identical - different AS hot_only",
            "archive - identical - different AS archive_only",
            "identical",
            "different",
            "hot = identical AS safe_to_drop",
        )
    )
