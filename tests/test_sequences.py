"""consecutive_pairs against a brute-force ordering, with a hot key and same-day ties."""

import datetime as dt
import random

from loanrisk.operators.sequences import consecutive_pairs


def test_pairs_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    rid = 0
    for key in range(6):
        n = 400 if key == 0 else rnd.randint(0, 6)  # key 0 is hot
        for _ in range(n):
            rid += 1
            day = dt.date(2025, 1, 1) + dt.timedelta(days=rnd.randint(0, 20 if key else 3))
            rows.append((key, day, rnd.randint(0, 3), rid, rnd.choice(["a", "b", "c"])))
    df = spark.createDataFrame(rows, "k int, d date, t int, id int, v string").repartition(5)
    got = sorted(tuple(r) for r in consecutive_pairs(df, "k", "d", ["t", "id"], "v").collect())
    want = []
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2], r[3]))
        want += [(key, a[4], b[4]) for a, b in zip(ordered, ordered[1:])]
    assert got == sorted(want)
