"""Type-2 history against a brute-force model on random observations."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators.history import scd2_history

ROW = st.tuples(st.sampled_from(["a", "b", ""]), st.integers(1, 6), st.sampled_from([None, "N", "S", "W"]))


def brute_force(rows):
    """Versions per key: same-day duplicates resolve to the greatest value
    (NULL lowest); a version opens on every change, NULL equal to NULL."""
    days = {}
    for k, d, v in rows:
        days.setdefault(k, {}).setdefault(d, set()).add(v)
    out = []
    for k, per_day in days.items():
        versions = []
        for d in sorted(per_day):
            vals = [x for x in per_day[d] if x is not None]
            best = max(vals) if vals else None
            if versions and versions[-1][1] == best:
                versions[-1][2] = d
            else:
                versions.append([d, best, d])
        for i, (start, v, last) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            out.append((k, _day(last), v, _day(start), _day(end) if end else None))
    return sorted(out, key=repr)


def _day(i):
    return dt.date(2024, 1, i)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=25))
def test_scd2_matches_brute_force(spark, rows):
    df = spark.createDataFrame([(k, _day(d), v) for k, d, v in rows], "k string, d date, v string")
    got = sorted((tuple(r) for r in scd2_history(df, ["k"], "d").collect()), key=repr)
    assert got == brute_force(rows)
