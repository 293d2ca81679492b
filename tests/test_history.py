"""Revisions, the minute series, poller outages and the comparison of forecast models on small rows."""

import datetime as dt
import random

import pytest

from tickflow.operators import windows as W
from tickflow.plans import history, reports

START = dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc)


def after(seconds):
    return START + dt.timedelta(seconds=seconds)


def naive(time):
    return time.replace(tzinfo=None)


def test_history_reproduces_every_earlier_state(spark):
    rng = random.Random(4)
    rows = [("A", after(60 * rng.randrange(4)), float(rng.randrange(3)), after(rng.randrange(500))) for _ in range(60)]
    arrivals = spark.createDataFrame(rows, "asset string, ts timestamp, rate double, arrived_at timestamp")
    whole = history.revisions(arrivals).checkpoint()
    for moment in (after(-1), after(20), after(100), after(499)):
        earlier = history.revisions(arrivals.where(arrivals.arrived_at <= moment))
        newest = sorted(tuple(r) for r in earlier.where("replaced_at IS NULL").select("asset", "ts", "rate").collect())
        assert sorted(tuple(r) for r in history.known_at(whole, moment).collect()) == newest


@pytest.mark.parametrize("reach", [30, 300])
def test_minutes_take_the_newest_tick_within_reach(spark, reach):
    rng = random.Random(reach)
    rows = [("A", rng.randrange(0, 6000), float(rng.randrange(5))) for _ in range(40)] + [("B", 60, 1.0), ("B", 60, 2.0), ("B", 361, 3.0)]
    ticks = spark.createDataFrame([(a, after(s), r) for a, s, r in rows], "asset string, ts timestamp, rate double")
    want = set()
    for asset in "AB":
        for minute in range(0, 7000, 60):
            near = [(s, r) for a, s, r in rows if a == asset and minute - reach <= s <= minute]
            if near:
                want.add((asset, naive(after(minute)), max(near)[1], naive(after(max(near)[0]))))
    got = [tuple(r) for r in history.minute_series(ticks, reach).collect()]
    assert len(got) == len(want) and set(got) == want


def plain_outages(polls):
    found = []
    for poller in {p[1] for p in polls}:
        run = []
        for poll in [*sorted((p for p in polls if p[1] == poller), key=lambda p: (p[3], p[0])), None]:
            if poll and poll[4] != 200:
                run.append(poll)
            elif run:
                start, end = run[0][3], poll and poll[3]
                missed = {p[2] for p in run}
                covered = {p[2] for p in polls if p[4] == 200 and p[1] != poller and p[3] >= start and (end is None or p[3] < end)}
                found.append((poller, run[0][0], start, end, len(run), len(missed), len(missed & covered)))
                run = []
    return found


@pytest.mark.parametrize("block_rows", [3, W.DEFAULT_BLOCK_ROWS])
def test_outages_match_a_plain_search(spark, block_rows):
    """Made-up polls, many of them at the same time."""
    rng = random.Random(9)
    polls = [(i, rng.choice("PQR"), rng.choice("xyz"), after(600 * rng.randrange(25)), rng.choice([200, 200, 500, 404, None])) for i in range(150)]
    polls += [(900, "S", "x", after(0), None), (901, "T", "x", after(90_000), 200)]
    table = spark.createDataFrame(polls, "poll_id long, poller string, endpoint string, requested_at timestamp, status int")
    got = [tuple(r) for r in reports.outages(table, block_rows).collect()]
    want = [(p, i, naive(start), end and naive(end), *counts) for p, i, start, end, *counts in plain_outages(polls)]
    assert sorted(got, key=lambda r: r[1]) == sorted(want, key=lambda r: r[1])
