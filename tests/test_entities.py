"""Customer resolution on hand-built records, against a brute-force union-find."""

import datetime as dt

from loanrisk.operators.entities import connected_groups

D = dt.date(1980, 1, 1)
# Made-up customer records for the test.
ROWS = [
    (1, "LGC-00000001", "Ana", "Ruiz", D),
    (2, " lgc-00000001 ", "Other", "Person", dt.date(1990, 5, 5)),   # same legacy id, padded, lower-case
    (3, None, " other ", "PERSON", dt.date(1990, 5, 5)),           # same name and birth date as 2
    (4, "", "Solo", "Alone", None),                                 # empty id, no birth date: alone
    (5, "", "Solo", "Alone", None),                                 # same name but no birth date: alone
    (6, "LGC-00000009", "X", None, D),
    (7, "LGC-00000009", "Y", "Z", D),
    (8, None, "y", " z", D),                                        # chains 6-7-8
    (9, None, None, None, None),
]


def brute_force(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def key_sets(r):
        keys = []
        if r[1] is not None and r[1].strip().upper():
            keys.append(("x", r[1].strip().upper()))
        if r[2] is not None and r[3] is not None and r[4] is not None:
            keys.append(("n", r[2].strip().lower(), r[3].strip().lower(), r[4]))
        return keys

    for a in rows:
        for b in rows:
            if a[0] < b[0] and set(key_sets(a)) & set(key_sets(b)):
                parent[find(b[0])] = find(a[0])
    groups = {}
    for r in rows:
        groups.setdefault(find(r[0]), []).append(r[0])
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


def test_groups_match_brute_force(spark):
    df = spark.createDataFrame(ROWS, "customer_id bigint, external_customer_id string, first_name string, "
                                     "last_name string, birth_date date")
    got = {r.customer_id: (r.group_id, r.group_size) for r in connected_groups(df).collect()}
    assert got == brute_force(ROWS)
    assert got[3] == (1, 3) and got[8] == (6, 3) and got[4] == (4, 1) and got[9] == (9, 1)


def test_long_chain_settles(spark):
    # Made-up records: customer i shares a legacy id with i+1 when i is even,
    # and a name and birth date with i+1 when i is odd, forming one chain.
    rows = []
    for i in range(1, 41):
        legacy = f"LGC-{i - i % 2:08d}"
        name = f"n{i + i % 2}"
        rows.append((i, legacy, name, "x", D))
    rows.append((99, "LGC-99999999", "solo", "y", D))
    df = spark.createDataFrame(rows, "customer_id bigint, external_customer_id string, first_name string, "
                                     "last_name string, birth_date date")
    got = {r.customer_id: (r.group_id, r.group_size) for r in connected_groups(df).collect()}
    assert got == brute_force(rows)
    assert got[40] == (1, 40) and got[99] == (99, 1)
