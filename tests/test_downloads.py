"""Planning the downloads of trackers and merging their slices."""

import bz2
import datetime as dt
import glob
import random

from bugscope.operators.downloads import download_windows

START = dt.date(2015, 2, 20)


def windows_of(days, most):
    """Windows over a list of bugs per day, one day after the other."""
    found = []
    for i, n in enumerate(days):
        if found and found[-1][2] + n <= most:
            found[-1] = (found[-1][0], i, found[-1][2] + n)
        else:
            found.append((i, i, n))
    return [(k, START + dt.timedelta(a), START + dt.timedelta(b), n, n <= most) for k, (a, b, n) in enumerate(found, 1)]


def test_windows_reach_as_far_as_they_can(spark):
    draw = random.Random(4)
    plans = {f"d{i}": [1, *(draw.choice([0, 0, 1, 3, 5, 9]) for _ in range(40)), 2] for i in range(4)} | {"big": [7, 0, 9, 0, 0, 6, 1], "one": [9]}
    rows, bug = [], 0
    for dataset, days in plans.items():
        for i, n in enumerate(days):
            for _ in range(n):
                bug += 1
                day = dt.datetime.combine(START, dt.time(23, 59)) + dt.timedelta(i)
                rows += [(dataset, bug, day), (dataset, bug, START)] if i else [(dataset, bug, day)]
    table = spark.createDataFrame([(d, b, dt.datetime(x.year, x.month, x.day)) for d, b, x in rows], "dataset string, bug_id long, changed timestamp_ntz")
    got = download_windows(table, 6).collect()
    for dataset, days in plans.items():
        assert sorted(tuple(r)[1:] for r in got if r.dataset == dataset) == windows_of(days, 6)
