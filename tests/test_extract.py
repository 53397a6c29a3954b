import os

import pytest

from strata.plans import customers
from strata.sources.extract import TooManyBadLines, file_checks, quarantine, read_extract_files

HEADER = "custno,firstname,lastname,age,profession"
# Made-up extract lines for the test, with deliberately malformed ones.
GOOD = ['4000000001,Ana,Lima,30,Nurse', '4000000002,"Smith, Jr","O""Neil",41,', '4000000003,Zoë,,,Chef']
BAD = ['4000000004,Bo,Li,abc,Cook', '4000000005;Cy;Ra;20;Pilot', 'N/A,Di,Vo,22,Clerk', '4000000006,Ed,Fu,33,A,B']


def write(workdir, name, lines):
    path = os.path.join(workdir, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def lines_df(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_classification_and_file_checks(spark):
    df = lines_df(spark, {"a/custs_header_20230908": [HEADER] + GOOD + BAD[:2],
                          "b/custs_header_20230908": [HEADER] + GOOD + BAD,
                          "a/custs_header_20230913.csv": [HEADER] + GOOD,
                          "a/custs_header_20230909": ["wrong"] + GOOD})
    got = {r.file_name: r for r in file_checks(df).collect()}
    a = got["a/custs_header_20230908"]
    assert (a.header_ok, a.data_lines, a.bad_lines, a.accepted, a.date_accepted) == (True, 5, 2, True, False)
    assert got["b/custs_header_20230908"].bad_lines == 4 and not got["b/custs_header_20230908"].accepted
    assert got["a/custs_header_20230913.csv"].business_date is None
    assert not got["a/custs_header_20230909"].header_ok
    reasons = {r.line: r.reason for r in quarantine(df).collect()}
    assert reasons == {BAD[0]: "age", BAD[1]: "field_count", BAD[2]: "custno", BAD[3]: "field_count"}


def test_bad_line_limit(spark, run, workdir):
    ok = write(workdir, "r0/custs_header_20230908", [HEADER] + GOOD + BAD[:2])
    rows = read_extract_files(spark, [ok], workdir, stage_fn=lambda d: run.stage(d, "x")).collect()
    assert len(rows) == 3
    by_no = {r.custno: r for r in rows}
    assert by_no[4000000002].firstname == "Smith, Jr" and by_no[4000000002].lastname == "O\"Neil"
    assert by_no[4000000002].profession is None and by_no[4000000003].age is None
    assert rows[0].file_name == "r0/custs_header_20230908"
    bad = write(workdir, "r1/custs_header_20230909", [HEADER] + GOOD + BAD[:3])
    with pytest.raises(TooManyBadLines):
        read_extract_files(spark, [bad], workdir, stage_fn=lambda d: run.stage(d, "y"))


def test_snapshot_load_rejects_before_write(spark, run, workdir):
    bad_name = write(workdir, "r0/custs_header_20230913.csv", [HEADER] + GOOD)
    with pytest.raises(ValueError):
        customers.customer_snapshot_load(run, [bad_name], workdir)
    assert not spark.catalog.tableExists(run.curated(customers.HISTORY_SPEC.name).replace("`", ""))


def test_snapshot_and_merge(spark, run, workdir):
    f1 = write(workdir, "r0/custs_header_20230908", [HEADER] + GOOD)
    f2 = write(workdir, "r0/custs_header_20230909", [HEADER, '4000000001,Ana,Lima,31,Nurse', '4000000009,Al,Bo,20,'])
    customers.customer_snapshot_load(run, [f1], workdir)
    counts = customers.customer_snapshot_load(run, [f2], workdir).collect()
    assert [(r.datadt.day, r.rows) for r in counts] == [(8, 3), (9, 2)]
    customers.customer_current_merge(run, [f1], workdir)
    cur = customers.customer_current_merge(run, [f2], workdir)
    got = {r.custno: (r.name, r.age, r.profession, r.datadt.day) for r in cur.collect()}
    assert got[4000000001] == ("Ana,Lima", 31, "Nurse", 9)
    assert got[4000000002] == ("Smith, Jr,O\"Neil", 41, "na", 8)
    assert got[4000000003] == (None, None, "Chef", 8)
    assert got[4000000009] == ("Al,Bo", 20, "na", 9)


def test_incremental_run_from_one_path(spark, run, workdir):
    f1 = write(workdir, "r0/custs_header_20230908", [HEADER] + GOOD)
    f2 = write(workdir, "r0/custs_header_20230909", [HEADER, '4000000001,Ana,Lima,31,Nurse'])
    customers.customer_incremental_run(run, f1, workdir)
    out = customers.customer_incremental_run(run, f2, workdir).collect()
    got = {(r.table_role, r.datadt.day): r.rows for r in out}
    assert got == {("history", 8): 3, ("history", 9): 1, ("current", 8): 2, ("current", 9): 1}
    with pytest.raises(ValueError):
        customers.customer_incremental_run(run, write(workdir, "r0/custs_header_20230910.csv", [HEADER]), workdir)


def test_rejected_file_leaves_history_unchanged(spark, run, workdir):
    good = write(workdir, "r0/custs_header_20230908", [HEADER] + GOOD)
    customers.customer_snapshot_load(run, [good], workdir)
    before = sorted(tuple(r) for r in spark.table(run.curated(customers.HISTORY_SPEC.name)).collect())
    bad = write(workdir, "r0/custs_header_20230908b", [HEADER] + GOOD)
    with pytest.raises(ValueError):
        customers.customer_snapshot_load(run, [bad], workdir)
    three_bad = write(workdir, "r1/custs_header_20230908", [HEADER, GOOD[0], BAD[0], BAD[1], BAD[3]])
    with pytest.raises(TooManyBadLines):
        customers.customer_snapshot_load(run, [three_bad], workdir)
    after = sorted(tuple(r) for r in spark.table(run.curated(customers.HISTORY_SPEC.name)).collect())
    assert before == after and len(after) == 3
