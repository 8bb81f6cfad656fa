"""Shifts planned by each owner's calendar agree with walking through the working time minute by minute."""

import datetime as dt
import random

from snapshift.operators.worktime import plan_shifts

WEEKS = [("anna", d, *h) for d in range(5) for h in ((8, 12), (13, 17))] + [("ben", d, 6, 14) for d in range(1, 6)]
LEAVE = [("anna", dt.date(2024, 3, d), 0, 24) for d in range(1, 8)] + [
    ("ben", dt.date(2024, 3, 15), 9, 11), ("ben", dt.date(2024, 3, 15), 10, 12), ("anna", dt.date(2024, 3, 12), 12, 14)
]


def walked(owner, start, hours):
    """End and number of dates of a shift, minute by minute."""
    if start is None:
        return None, None
    if owner not in ("anna", "ben"):
        end = start + dt.timedelta(hours=hours)
        return end, (end.date() - start.date()).days + 1
    left, now, dates = hours * 60, start, set()
    while left:
        at = now.hour + now.minute / 60
        on = any(o == owner and d == now.weekday() and b <= at < e for o, d, b, e in WEEKS)
        away = any(o == owner and d == now.date() and b <= at < e for o, d, b, e in LEAVE)
        if on and not away:
            left -= 1
            dates.add(now.date())
        now += dt.timedelta(minutes=1)
    return now, len(dates)


def test_shifts_agree_with_a_walk_through_the_minutes(spark):
    draw = random.Random(7)
    shifts = [
        (n, draw.choice(["anna", "ben", "cleo", None]), dt.datetime(2024, 2, 25) + dt.timedelta(minutes=draw.randrange(30 * 24 * 60)), draw.randint(1, 12))
        for n in range(300)
    ]
    # ends and starts exactly on the edges of intervals, repeated rows and a missing start
    shifts += [(300, "anna", dt.datetime(2024, 3, 11, 8), 4), (301, "anna", dt.datetime(2024, 3, 11, 17), 8), (302, "ben", None, 3)] * 2
    frame = spark.createDataFrame(shifts, "n INT, owner STRING, start TIMESTAMP_NTZ, hours INT")
    calendars = spark.createDataFrame(WEEKS, "owner STRING, weekday INT, begin_hour INT, end_hour INT")
    leave = spark.createDataFrame(LEAVE, "owner STRING, date DATE, begin_hour INT, end_hour INT")
    got = sorted(tuple(r) for r in plan_shifts(frame, "start", "hours", "owner", calendars, leave).select("n", "end_ts", "days").collect())
    assert got == sorted((n, *walked(owner, start, hours)) for n, owner, start, hours in shifts)


def test_no_shifts_give_no_rows(spark):
    frame = spark.createDataFrame([], "owner STRING, start TIMESTAMP_NTZ, hours INT")
    calendars = spark.createDataFrame(WEEKS, "owner STRING, weekday INT, begin_hour INT, end_hour INT")
    leave = spark.createDataFrame(LEAVE, "owner STRING, date DATE, begin_hour INT, end_hour INT")
    assert plan_shifts(frame, "start", "hours", "owner", calendars, leave).count() == 0
