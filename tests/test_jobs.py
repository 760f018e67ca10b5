"""Jobs whose results are not one plain SQL query: approximations, loads, models."""

from __future__ import annotations

import datetime as dt
import math
import unicodedata

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.fuzzy import ACCENTED, PLAIN
from ledgerlens.plans import (buyer_reports, employee_reports, identity_reports, income_model,
                              loading_jobs, report_run, sales_reports, user_reports)
from ledgerlens.sources import batch_load
from ledgerlens.sources.schemas import USERS
from tests.compare import assert_same, duck
from tests.sequential_load import sequential_decisions
from tests.sign_ups import SIGN_UPS

FOLDERS = ["sf0.01", "odd"]


def _within(estimate, exact, rel=0.05, exact_below=100):
    if exact < exact_below:
        return estimate == exact
    return abs(estimate - exact) <= rel * exact


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_distinct_estimates(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    con = duck(folder)
    exact = dict(con.execute(
        "SELECT CAST(date_trunc('month', received_at AT TIME ZONE 'UTC') AS DATE), "
        "count(DISTINCT user_name) FROM users GROUP BY 1").fetchall())
    got = {r.received_month: r.names
           for r in user_reports.approx_user_name_distinct(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)
    exact = dict(con.execute("SELECT product_key, count(DISTINCT customer_key) FROM "
                             "internet_sales WHERE product_key IS NOT NULL GROUP BY 1").fetchall())
    got = {r.product_key: r.customers
           for r in sales_reports.approx_product_distinct_customers(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)


def _position_ok(values, p, v):
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    slack = n // 100
    lo, hi = max(1, target - slack), min(n, target + slack)
    return v in values[lo - 1:hi]


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_quantile_estimates(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    emp = pd.read_parquet(f"{folder}/employees.parquet")
    got = employee_reports.approx_department_pay_quantiles(spark, folder).collect()
    assert len(got) == emp["department_name"].dropna().nunique()
    for r in got:
        vals = emp.loc[emp["department_name"] == r.department_name, "base_rate"].dropna().tolist()
        if not vals:
            assert r.median_base_rate is None and r.p90_base_rate is None
            continue
        assert _position_ok(vals, 0.5, r.median_base_rate)
        assert _position_ok(vals, 0.9, r.p90_base_rate)
    buyers = pd.read_parquet(f"{folder}/prospective_buyers.parquet")
    for r in buyer_reports.approx_buyer_income_quantiles(spark, folder).collect():
        vals = buyers.loc[buyers["occupation"] == r.occupation, "yearly_income"].dropna().tolist()
        for p, v in ((0.25, r.q1_income), (0.5, r.median_income), (0.75, r.q3_income)):
            assert _position_ok(vals, p, v)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_top_products(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    sales = pd.read_parquet(f"{folder}/internet_sales.parquet")
    q = sales.dropna(subset=["product_key"]).groupby("product_key")["order_quantity"].sum()
    total = q.sum()
    tenth = q.sort_values(ascending=False).iloc[min(9, len(q) - 1)]
    got = sales_reports.approx_top_products_by_quantity(spark, folder).collect()
    keys = {r.product_key for r in got}
    assert len(got) == min(10, len(q)) == len(keys)
    for r in got:
        assert q[r.product_key] >= tenth - 0.001 * total
        assert abs(r.est_quantity - q[r.product_key]) <= 0.001 * total
    assert set(q[q > tenth + 0.001 * total].index) <= keys


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_user_batch_load_follows_sequential_rules(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    log = loading_jobs.load_user_batches(spark, folder)
    got = {r.batch_id: (r.row_count, r.accepted, r.primary_key_violations,
                        r.not_null_violations, r.max_length_violations) for r in log.collect()}
    feed = pd.read_parquet(f"{folder}/users.parquet")
    assert got == sequential_decisions(feed)
    accepted = loading_jobs.accepted_users(spark, folder)
    expected_batches = {b for b, v in got.items() if v[1]}
    rows = accepted.collect()
    assert {r.batch_id for r in rows} == expected_batches
    assert len({r.user_id for r in rows}) == len(rows)
    assert all(r.user_id is not None and r.user_name is not None for r in rows)


def test_user_batch_load_resumes_without_repeating(spark, odd, tmp_path):
    feed = spark.read.schema(USERS).parquet(f"{odd}/users.parquet")
    cut = feed.select(F.percentile_approx("batch_id", 0.5)).first()[0]
    root = str(tmp_path / "load")
    table, _ = loading_jobs.run_user_batch_load(spark, feed.where(F.col("batch_id") <= cut), root)
    before = spark.table(table).count()
    _, log = loading_jobs.run_user_batch_load(spark, feed, root, table=table)
    got = {r.batch_id: (r.row_count, r.accepted, r.primary_key_violations,
                        r.not_null_violations, r.max_length_violations) for r in log.collect()}
    assert got == sequential_decisions(pd.read_parquet(f"{odd}/users.parquet"))
    stored = spark.table(table)
    assert stored.count() >= before
    assert stored.count() == stored.select("batch_id", "line_no").distinct().count()
    loaded = stored.count()
    assert loaded == sum(rows for rows, accepted, *_ in got.values() if accepted)
    # A third run finds nothing new and keeps what is stored.
    _, again = loading_jobs.run_user_batch_load(spark, feed, root, table=table)
    assert again.count() == len(got) and spark.table(table).count() == loaded


@pytest.mark.parametrize("batch, accepted, rule", [
    ([(8, "Gus", None)], True, None),
    ([(8, "g" * 30, "e" * 50)], True, None),
    ([(34, "Gus", None)], False, "primary_key_violations"),
    ([(8, "Gus", None), (8, "Hal", None)], False, "primary_key_violations"),
    ([(None, "Gus", None)], False, "primary_key_violations"),
    ([(8, "Gus", None), (9, None, None)], False, "not_null_violations"),
    ([(8, "g" * 31, None)], False, "max_length_violations"),
    ([(8, "Gus", "e" * 51)], False, "max_length_violations"),
])
def test_batch_append_whole_or_nothing(spark, tmp_path, batch, accepted, rule):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [(u, n, e, 1, i + 1, t0) for i, (u, n, e) in enumerate(SIGN_UPS)]
    rows += [(u, n, e, 2, i + 1, t1) for i, (u, n, e) in enumerate(batch)]
    feed = spark.createDataFrame(rows, USERS)
    table, log = loading_jobs.run_user_batch_load(spark, feed, str(tmp_path / "t"))
    decision = {r.batch_id: r for r in log.collect()}
    assert decision[1].accepted and decision[2].accepted == accepted
    assert spark.table(table).count() == len(SIGN_UPS) + (len(batch) if accepted else 0)
    if rule:
        assert decision[2][rule] > 0


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_quarantines_and_merge(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    assert_same(loading_jobs.load_prospective_buyers(spark, folder), folder,
                loading_jobs.BUYER_QUARANTINE_SQL)
    assert_same(loading_jobs.load_internet_sales(spark, folder), folder,
                loading_jobs.SALES_QUARANTINE_SQL)
    assert_same(loading_jobs.merge_sales_corrections(spark, folder), folder,
                loading_jobs.LATEST_LINE_VERSIONS_SQL)


def test_sales_import_rerun_writes_each_valid_row_once(spark, odd, tmp_path):
    sales = spark.read.parquet(f"{odd}/internet_sales.parquet")
    products = spark.read.parquet(f"{odd}/products.parquet")
    root = str(tmp_path / "imp")
    for _ in range(2):
        loading_jobs.import_sales(spark, sales, products, root)
    fact = spark.read.parquet(f"{root}/fact")
    assert fact.count() == fact.distinct().count()
    expected = duckdb.sql(
        f"SELECT count(*) FROM (SELECT DISTINCT * FROM read_parquet('{odd}/internet_sales.parquet')"
        f" WHERE product_key IN (SELECT product_key FROM read_parquet('{odd}/products.parquet'))"
        " AND customer_key IS NOT NULL)").fetchall()[0][0]
    assert fact.count() == expected


def test_merge_keeps_newest_and_ignores_older(spark, tmp_path):
    from ledgerlens.sources import current_state
    schema = "k string, line int, v int, loaded_at timestamp"
    t = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    root = str(tmp_path / "cur")
    current_state.merge_into(spark, spark.createDataFrame([("a", 1, 1, t[1])], schema), root,
                             ["k", "line"], "loaded_at")
    current_state.merge_into(spark, spark.createDataFrame([("a", 1, 0, t[0]), ("b", 1, 5, t[0])],
                                                          schema), root, ["k", "line"], "loaded_at")
    v = current_state.merge_into(spark, spark.createDataFrame([("a", 1, 9, t[2])], schema), root,
                                 ["k", "line"], "loaded_at")
    got = sorted(tuple(r) for r in current_state.read_current(spark, root, v).collect())
    assert got == [("a", 1, 9, t[2]), ("b", 1, 5, t[0])]


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_email_clusters(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    assert_same(identity_reports.user_identity_clusters(spark, folder), folder,
                identity_reports.EMAIL_CLUSTERS_SQL)


def _skeleton(s):
    s = s.strip().lower().translate(str.maketrans(ACCENTED, PLAIN))
    return "".join(ch for ch in s if unicodedata.category(ch)[0] in "LN")


def _near(a, b):
    va = {a} | {a[:i] + a[i + 1:] for i in range(len(a))}
    vb = {b} | {b[:i] + b[i + 1:] for i in range(len(b))}
    return bool(va & vb)


def _brute_force_persons(rows):
    """Pairwise statement of the fuzzy match rule, joined transitively."""
    parts = []
    for uid, name, email in rows:
        if uid is None or email is None:
            continue
        e = email.strip().lower()
        local, _, domain = e.partition("@")
        local = _skeleton(local.split("+", 1)[0])
        if local:
            parts.append((uid, _skeleton(name) if name else None, local, domain if "@" in e else None))
    parent = {u: u for u, *_ in parts}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for i, (u1, n1, l1, d1) in enumerate(parts):
        for u2, n2, l2, d2 in parts[i + 1:]:
            if d1 != d2 or d1 is None:
                linked = l1 == l2 and d1 == d2 and d1 is not None
            else:
                linked = (l1 == l2) or (bool(n1) and bool(n2) and (
                    (n1 == n2 and _near(l1, l2)) or (l1 == l2 and _near(n1, n2))))
            if linked:
                a, b = find(u1), find(u2)
                parent[max(a, b)] = min(a, b)
    groups = {}
    for u in parent:
        groups.setdefault(find(u), set()).add(u)
    return {u: (min(g), len(g)) for g in groups.values() if len(g) > 1 for u in g}


def test_fuzzy_matches_pairwise_rule(spark):
    # Made-up sign-ups: typos, separators, case, accents, +tags, shared common handles.
    rows = [
        (1, "amber_fox12", "amber.fox.x1@mail.example"),
        (2, "AmberFox12", " Amber.Fox.x1@mail.example"),
        (3, "amberfox12", "amberfox.x2@mail.example"),
        (4, "amberfx12", "amberfox.x2@mail.example"),
        (5, "test", "test@a.example"),
        (6, "test", "test@b.example"),
        (7, "Zoë", "zoe+news@mail.example"),
        (8, "zoe", "zoe@mail.example"),
        (9, "bob", None),
        (None, "bob", "bob@mail.example"),
        (10, "carl", "carl1@mail.example"),
        (11, "carl", "carl2@mail.example"),
        (12, "dana", "dana@x.example"),
        (12, "dana", "dana@x.example"),
    ]
    df = spark.createDataFrame(rows, "user_id long, user_name string, email string")
    got = {r.user_id: (r.person_id, r.person_ids)
           for r in identity_reports.fuzzy_duplicates(df).collect()}
    assert got == _brute_force_persons(rows)
    assert got[1] == got[2] == got[4] == (1, 4) and got[7] == (7, 2) and got[10] == (10, 2)
    assert 5 not in got and 9 not in got and 12 not in got


def test_fuzzy_keys_stay_few_for_unrelated_sign_ups(spark):
    # Made-up sign-ups; only the last two share a name.
    rows = [(k, f"user{k * 7919}", f"person{k * 7919}@mail.example") for k in range(100)]
    rows += [(200, "carl", "carl1@mail.example"), (201, "carl", "carl2@mail.example")]
    df = spark.createDataFrame(rows, "user_id long, user_name string, email string")
    deletions = 2 * (len("carl1") + 1)
    assert identity_reports.fuzzy_keys(df).count() == len(rows) + deletions


@pytest.mark.parametrize("broadcast", [0, 1_000_000])
def test_fuzzy_groups_do_not_depend_on_how_shared_keys_are_joined(spark, monkeypatch, broadcast):
    monkeypatch.setattr(identity_reports, "SHARED_KEYS_BROADCAST", broadcast)
    # Made-up sign-ups.
    rows = [(1, "carl", "carl1@mail.example"), (2, "carl", "carl2@mail.example"), (3, "dana", "dana@x.example"),
            (4, "dora", "dana@x.example"), (5, None, "dana@x.example"), (6, "carl", "c@mail.example")]
    df = spark.createDataFrame(rows, "user_id long, user_name string, email string")
    got = {tuple(r) for r in identity_reports.fuzzy_duplicates(df).collect()}
    assert got == {(1, 1, 2), (2, 1, 2), (3, 3, 3), (4, 3, 3), (5, 3, 3)}


def test_fuzzy_on_tables_is_consistent(spark, odd):
    users = pq.read_table(f"{odd}/users.parquet").to_pandas()
    rows = list(zip([None if pd.isna(v) else int(v) for v in users["user_id"]],
                    [None if not isinstance(v, str) else v for v in users["user_name"]],
                    [None if not isinstance(v, str) else v for v in users["email"]]))
    got = {r.user_id: (r.person_id, r.person_ids)
           for r in identity_reports.user_fuzzy_duplicates(spark, odd).collect()}
    assert got == _brute_force_persons(rows)


def test_income_model_beats_occupation_means(spark, sf001):
    buyers = spark.read.parquet(f"{sf001}/prospective_buyers.parquet")
    model_err, base_err = income_model.holdout_errors(buyers)
    assert model_err <= 0.95 * base_err
    predicted = income_model.buyer_income_imputation(spark, sf001).collect()
    missing = buyers.where(F.col("yearly_income").isNull()).count()
    assert len(predicted) == missing == len({r.prospective_buyer_key for r in predicted})
    assert all(r.predicted_income is not None and 0 <= r.predicted_income <= 1_000_000
               for r in predicted)


def test_report_run_counts_match_reports(spark, sf0001, tmp_path):
    out = report_run.run_reports(spark, sf0001, str(tmp_path / "reports"))
    got = {r.report: r.rows for r in out.collect()}
    assert list(got) == list(report_run.REPORTS)
    for name, report in report_run.REPORTS.items():
        assert got[name] == report(spark, sf0001).count()
        assert spark.read.parquet(f"{tmp_path}/reports/{name}").count() == got[name]
    again = {r.report: r.rows for r in
             report_run.run_reports(spark, sf0001, str(tmp_path / "reports")).collect()}
    assert again == got


def test_decisions_schema(spark, odd):
    log = loading_jobs.load_user_batches(spark, odd)
    assert log.columns == list(batch_load.DECISION_COLUMNS)


def test_buyer_import_rerun_replaces_outputs(spark, odd, tmp_path):
    buyers = spark.read.parquet(f"{odd}/prospective_buyers.parquet")
    root = str(tmp_path / "buyers")
    first = loading_jobs.import_buyers(spark, buyers, root).count()
    passed = spark.read.parquet(f"{root}/buyers").count()
    second = loading_jobs.import_buyers(spark, buyers, root).count()
    assert first == second
    assert spark.read.parquet(f"{root}/buyers").count() == passed
    assert passed + first == buyers.count()


def test_merging_the_same_rows_again_changes_nothing(spark, odd, tmp_path):
    from ledgerlens.sources import current_state
    sales = spark.read.parquet(f"{odd}/internet_sales.parquet")
    root = str(tmp_path / "current")
    v1 = current_state.merge_into(spark, sales, root, loading_jobs.LINE_KEY, "loaded_at")
    v2 = current_state.merge_into(spark, sales, root, loading_jobs.LINE_KEY, "loaded_at")
    a = current_state.read_current(spark, root, v1)
    b = current_state.read_current(spark, root, v2)
    assert v2 == v1 + 1
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_batch_rejection_lines_follow_sequential_rules(spark, data_root, folder_name):
    from tests.sequential_load import sequential_rejected_lines
    folder = f"{data_root}/{folder_name}"
    got = {(r.batch_id, r.line_no): (r.user_id, r.primary_key, r.not_null, r.max_length)
           for r in loading_jobs.user_batch_rejections(spark, folder).collect()}
    assert got == sequential_rejected_lines(pd.read_parquet(f"{folder}/users.parquet"))


def _feed(spark, batches):
    """Sign-ups from lists of ids, one load batch a day."""
    return spark.createDataFrame([
        (i, "heron", None, day, line, dt.datetime(2024, 1, 1) + dt.timedelta(days=day))
        for day, ids in batches.items() for line, i in enumerate(ids, 1)], USERS)


def test_an_id_stays_taken_after_a_restart(spark, tmp_path):
    """Also when the catalog has forgotten the table."""
    root = str(tmp_path / "job")
    table, _ = loading_jobs.run_user_batch_load(spark, _feed(spark, {1: [7]}), root)
    again = _feed(spark, {1: [7], 2: [7], 3: [8]})
    spark.sql(f"DROP TABLE {table}")
    _, log = loading_jobs.run_user_batch_load(spark, again, root)
    assert {r.batch_id: r.accepted for r in log.collect()} == {1: True, 2: False, 3: True}


def test_a_long_chain_of_conflicts_is_decided_to_its_end(spark, tmp_path):
    chain = {k: [k, k + 1] for k in range(1, 10)}
    _, log = loading_jobs.run_user_batch_load(spark, _feed(spark, chain), str(tmp_path / "job"))
    assert {r.batch_id: r.accepted for r in log.collect()} == {k: k % 2 == 1 for k in chain}


def test_an_empty_feed_loads_nothing(spark, tmp_path):
    _, log = loading_jobs.run_user_batch_load(spark, _feed(spark, {}), str(tmp_path / "job"))
    assert log.count() == 0
