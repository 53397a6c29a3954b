import datetime as dt

from strata.plans.history import changes_by_date, latest_per_customer, scd2_intervals

D = [dt.date(2023, 9, d) for d in range(1, 6)]


def hist(spark, rows):
    return spark.createDataFrame(rows, "custno bigint, name string, age bigint, profession string, datadt date")


def brute_intervals(rows):
    out = {}
    by = {}
    for r in set(rows):
        if r[0] is not None:
            by.setdefault(r[0], []).append(r)
    key = lambda r: (r[4], tuple((v is not None, v) for v in r[1:4]))
    for c, rs in by.items():
        rs.sort(key=key)
        versions = []
        for r in rs:
            if not versions or versions[-1][1:4] != r[1:4]:
                versions.append(r)
        for i, v in enumerate(versions):
            nxt = versions[i + 1][4] if i + 1 < len(versions) else None
            out[(c, v[4], v[1], v[2], v[3])] = (nxt, nxt is None)
    return out


ROWS = [(1, "a", 30, "p", D[0]), (1, "a", 30, "p", D[1]), (1, "a", 31, "p", D[2]), (1, "a", 30, "p", D[3]),
        (2, "b", None, None, D[0]), (2, "b", None, None, D[0]), (2, "c", 5, None, D[1]), (2, "b", 5, None, D[1]),
        (None, "n", 1, "x", D[0]), (3, "z", 9, "q", D[4])]


def test_scd2_matches_brute_force(spark):
    got = {(r.custno, r.valid_from, r.name, r.age, r.profession): (r.valid_to, r.is_current)
           for r in scd2_intervals(hist(spark, ROWS)).collect()}
    assert got == brute_intervals(ROWS)
    current = {}
    for k, (_, cur) in got.items():
        current[k[0]] = current.get(k[0], 0) + cur
    assert set(current.values()) == {1}


def test_latest_and_changes(spark):
    latest = {r.custno: r.datadt for r in latest_per_customer(hist(spark, ROWS)).collect()}
    assert latest == {1: D[3], 2: D[1], 3: D[4]}
    got = {r.datadt: (r.sent, r.new, r.changed, r.unchanged) for r in changes_by_date(hist(spark, ROWS)).collect()}
    assert got[D[0]] == (2, 2, 0, 0)
    assert got[D[1]] == (2, 0, 1, 1)
    assert got[D[2]] == (1, 0, 1, 0)
    assert got[D[3]] == (1, 0, 1, 0)
    assert got[D[4]] == (1, 1, 0, 0)
