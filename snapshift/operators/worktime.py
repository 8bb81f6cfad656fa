"""Working time on a weekly calendar, computed per row without a join.

A weekly calendar is a short list of working intervals, each inside one day
of a Monday-based week.  The cumulative working time up to any instant is
``weeks * week_total + worked_so_far_this_week``; adding a shift's hours to
that number and inverting it gives the end instant.  Because the interval
list is a literal, both directions unroll into plain arithmetic and CASE
expressions (one term per interval), computed in stages so no subexpression
is repeated: the operator is one projection inside whole-stage codegen, with
no shuffle, no lambda and no Python.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_US = 86_400_000_000
WEEK_US = 7 * DAY_US
HOUR_US = 3_600_000_000
_EPOCH = "1970-01-01 00:00:00"
# 1970-01-01 was a Thursday: shifting by 3 days makes weeks start on Monday.
_MONDAY_SHIFT_US = 3 * DAY_US


def _intervals(week: Sequence[tuple[int, float, float]]) -> tuple[list[tuple[int, int, int, int]], int]:
    """(begin_us, end_us, worked_before_us, weekday) per interval, in week order."""
    spans = []
    for weekday, begin_h, end_h in week:
        if not (0 <= weekday <= 6 and 0 <= begin_h < end_h <= 24):
            raise ValueError(f"bad working interval {(weekday, begin_h, end_h)}")
        spans.append((weekday * DAY_US + round(begin_h * HOUR_US), weekday * DAY_US + round(end_h * HOUR_US), weekday))
    spans.sort()
    out, acc = [], 0
    for i, (b, e, wd) in enumerate(spans):
        if i and b < spans[i - 1][1]:
            raise ValueError("working intervals overlap")
        out.append((b, e, acc, wd))
        acc += e - b
    if acc == 0:
        raise ValueError("the calendar has no working time")
    return out, acc


def _lit(v: int) -> Column:
    return F.lit(v).cast("bigint")


def add_working_hours(
    shifts: DataFrame,
    start: str,
    hours: str | Column,
    week: Sequence[tuple[int, float, float]],
    end_col: str = "end_ts",
    days_col: str = "days",
) -> DataFrame:
    """End instant and number of working days of each shift.

    ``week`` lists (weekday 0=Monday, begin hour, end hour).  Work starts at
    the first working instant at or after ``start``; the end is the instant
    at which ``hours`` of working time are used up, and a shift that ends
    exactly on an interval's end ends there.  ``days`` counts the distinct
    dates with worked time, at least 1.  A NULL start gives NULL results.
    """
    spans, week_total = _intervals(week)
    workdays = sorted({wd for _, _, _, wd in spans})
    days_before = {d: sum(1 for w in workdays if w < d) for d in range(7)}
    per_week_days = len(workdays)
    hours_col = F.col(hours) if isinstance(hours, str) else hours

    # stage 1: position of the start in its week
    us = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(start).cast("timestamp_ntz"))
    shifted = us + _lit(_MONDAY_SHIFT_US)
    week_no = F.floor(shifted / _lit(WEEK_US)).cast("bigint")
    out = shifts.withColumns(
        {"__wt_week": week_no, "__wt_in": shifted - week_no * _lit(WEEK_US), "__wt_len": F.round(hours_col.cast("double") * HOUR_US).cast("bigint")}
    )

    # stage 2: cumulative working time at the start and at the end
    zero = _lit(0)
    done = reduce(lambda a, b: a + b, [F.greatest(zero, F.least(F.col("__wt_in"), _lit(e)) - _lit(b)) for b, e, _, _ in spans])
    begin_total = F.col("__wt_week") * _lit(week_total) + done
    out = out.withColumn("__wt_begin", begin_total).withColumn("__wt_end", F.col("__wt_begin") + F.col("__wt_len"))

    # stage 3: the week and the offset into its working time, start side (first working instant) and end side
    k1 = F.floor(F.col("__wt_begin") / _lit(week_total)).cast("bigint")
    k2 = (F.ceil(F.col("__wt_end") / _lit(week_total)) - 1).cast("bigint")
    out = out.withColumns({"__wt_k1": k1, "__wt_k2": k2}).withColumns(
        {
            "__wt_r1": F.col("__wt_begin") - F.col("__wt_k1") * _lit(week_total),
            "__wt_r2": F.col("__wt_end") - F.col("__wt_k2") * _lit(week_total),
        }
    )

    # stage 4: locate the interval; the start side is closed left, the end side closed right
    r1, r2 = F.col("__wt_r1"), F.col("__wt_r2")
    first_day, end_in_week, last_day = None, None, None
    for b, e, c, wd in spans:
        hit1 = (r1 >= _lit(c)) & (r1 < _lit(c + e - b))
        hit2 = (r2 > _lit(c)) & (r2 <= _lit(c + e - b))
        first_day = (F.when(hit1, _lit(days_before[wd])) if first_day is None else first_day.when(hit1, _lit(days_before[wd])))
        end_in_week = (F.when(hit2, _lit(b - c) + r2) if end_in_week is None else end_in_week.when(hit2, _lit(b - c) + r2))
        last_day = (F.when(hit2, _lit(days_before[wd])) if last_day is None else last_day.when(hit2, _lit(days_before[wd])))
    first_day = F.col("__wt_k1") * _lit(per_week_days) + first_day
    last_day = F.col("__wt_k2") * _lit(per_week_days) + last_day
    end_us = F.col("__wt_k2") * _lit(WEEK_US) + end_in_week - _lit(_MONDAY_SHIFT_US)
    end_ts = F.timestamp_add("MICROSECOND", end_us, F.lit(_EPOCH).cast("timestamp_ntz"))
    days = F.greatest(_lit(1), last_day - first_day + _lit(1)).cast("int")
    valid = F.col(start).isNotNull() & hours_col.isNotNull()
    out = out.withColumns({end_col: F.when(valid, end_ts), days_col: F.when(valid, days)})
    return out.drop(*[c for c in out.columns if c.startswith("__wt_")])


def working_intervals(calendars: DataFrame, leave: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The time each owner works from ``first`` to ``last``: owner, date, begin, end (microseconds of the day).

    ``calendars`` has ``owner``, ``weekday`` (0 is Monday), ``begin_hour`` and ``end_hour``, without overlaps;
    ``leave`` has ``owner``, ``date``, ``begin_hour`` and ``end_hour`` and may overlap.
    """
    day = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date")
    at = [F.round(F.col(c) * HOUR_US).cast("bigint").alias(n) for c, n in (("begin_hour", "begin"), ("end_hour", "end"))]
    span = F.struct("begin", "end")
    work = calendars.select("owner", "weekday", *at).groupBy("owner", "weekday").agg(F.collect_list(span).alias("spans"))
    away = leave.select("owner", "date", *at).groupBy("owner", "date").agg(F.collect_list(span).alias("away"))
    days = work.select("owner", "weekday", "spans", day).where(F.weekday("date") == F.col("weekday"))
    days = days.join(away, ["owner", "date"], "left")

    def without(spans: Column, gone: Column) -> Column:
        def rest(s: Column) -> Column:
            before = F.struct(s.begin.alias("begin"), F.least(s.end, gone.begin).alias("end"))
            after = F.struct(F.greatest(s.begin, gone.end).alias("begin"), s.end.alias("end"))
            return F.filter(F.array(before, after), lambda x: x.begin < x.end)

        return F.flatten(F.transform(spans, rest))

    free = F.aggregate(F.coalesce("away", F.expr("array()").cast("array<struct<begin:bigint,end:bigint>>")), F.col("spans"), without)
    return days.select("owner", "date", F.inline(free))


def plan_shifts(shifts: DataFrame, start: str, hours: str, owner: str, calendars: DataFrame, leave: DataFrame) -> DataFrame:
    """Add ``end_ts`` and ``days`` to each shift, by the working time of its owner.

    ``end_ts`` is the instant at which the positive whole or part ``hours`` of working time
    outside leave are used up; ``days`` counts the dates with worked time.  An owner
    without a calendar works around the clock.  A NULL start gives NULL results.  An owner with a
    calendar must have a working hour in every two months; should the shift not end
    within the planned time, its results are NULL.

    Working time is numbered through per owner, so that a shift needs two lookups by key: the time worked
    before its start, by date, and the interval in which its last hour ends, by the hour's number.
    """
    bounds = shifts.agg(F.min(start).cast("date"), F.max(start).cast("date"), F.max(hours)).first()
    first, last = bounds[0] or dt.date(1970, 1, 1), bounds[1] or dt.date(1970, 1, 1)
    # whole months ahead, so that the longest shift can end
    last = last + dt.timedelta(days=62 * (math.ceil(bounds[2] or 0) + 1))
    in_order = Window.partitionBy("owner").orderBy("date", "begin")
    spans = working_intervals(calendars, leave, first, last).withColumns(
        {"upto": F.sum(F.col("end") - F.col("begin")).over(in_order), "day_no": F.dense_rank().over(Window.partitionBy("owner").orderBy("date"))}
    ).withColumn("from", F.col("upto") - (F.col("end") - F.col("begin")))

    # what was worked before each date, dates without work included
    per_day = spans.groupBy("owner", "date").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    dates = calendars.select("owner").distinct().select("owner", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))
    earlier = Window.partitionBy("owner").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    length = F.aggregate("spans", F.lit(0).cast("bigint"), lambda a, s: a + s.end - s.begin)
    worked = dates.join(per_day, ["owner", "date"], "left").withColumn("length", F.coalesce(length, F.lit(0).cast("bigint")))
    worked = worked.withColumns(
        {
            "before": F.coalesce(F.sum("length").over(earlier), F.lit(0).cast("bigint")),
            "days_before": F.coalesce(F.count_if(F.col("length") > 0).over(earlier), F.lit(0).cast("bigint")),
        }
    ).select(F.col("owner").alias("__o"), F.col("date").alias("__d"), "spans", "length", "before", "days_before")
    hour_no = F.explode(F.sequence(F.floor(F.col("from") / HOUR_US), F.floor((F.col("upto") - 1) / HOUR_US))).alias("__hour")
    by_hour = spans.select(F.col("owner").alias("__owner"), hour_no, "from", "upto", F.col("date").alias("__date"), "begin", "day_no")

    ts = F.col(start).cast("timestamp_ntz")
    in_day = F.timestamp_diff("MICROSECOND", F.date_trunc("day", ts).cast("timestamp_ntz"), ts)
    done = F.aggregate("spans", F.lit(0).cast("bigint"), lambda a, s: a + F.greatest(_lit(0), F.least(F.col("__in_day"), s.end) - s.begin))
    needed = F.round(F.col(hours).cast("double") * HOUR_US).cast("bigint")
    out = shifts.withColumns({"__in_day": in_day, "__needed": needed, "__day": F.col(start).cast("date")})
    out = out.join(worked, (F.col(owner) == F.col("__o")) & (F.col("__day") == F.col("__d")), "left")
    out = out.withColumn("__done", F.coalesce(done, _lit(0))).withColumns(
        {
            "__target": F.col("before") + F.col("__done") + F.col("__needed"),
            "__first": F.col("days_before") + F.when((F.col("length") > 0) & (F.col("__done") == F.col("length")), 2).otherwise(1),
        }
    ).withColumn("__target_hour", F.floor((F.col("__target") - 1) / HOUR_US))
    inside = (F.col("from") < F.col("__target")) & (F.col("__target") <= F.col("upto"))
    out = out.join(by_hour, (F.col(owner) == F.col("__owner")) & (F.col("__target_hour") == F.col("__hour")) & inside, "left")
    out = out.join(calendars.select(F.col("owner").alias("__with")).distinct(), F.col(owner) == F.col("__with"), "left")
    planned = F.timestamp_add("MICROSECOND", F.col("begin") + F.col("__target") - F.col("from"), F.col("__date").cast("timestamp_ntz"))
    clock = F.timestamp_add("MICROSECOND", F.col("__needed"), ts)
    by_clock = F.col("__with").isNull()
    return out.select(
        *(F.col(c) for c in shifts.columns),
        F.when(by_clock, clock).otherwise(planned).alias("end_ts"),
        F.when(by_clock, F.date_diff(clock.cast("date"), F.col("__day")) + 1).otherwise(F.col("day_no") - F.col("__first") + 1).cast("int").alias("days"),
    )
