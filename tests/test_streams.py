"""Streaming jobs over several arriving files, with a restart half-way.

The tables are split into arrival-ordered files; each stream takes one
file per micro-batch, so per-epoch state is really carried between
micro-batches. The restart runs the first half, stops, adds the rest and
resumes from the same checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ledgerlens.plans import loading_jobs, sales_reports, user_reports
from ledgerlens.sources.schemas import INTERNET_SALES, USERS
from ledgerlens.streaming import sales_streams as S
from ledgerlens.streaming import user_streams as U
from tests.compare import assert_same
from tests.sequential_load import sequential_decisions

PARTS = 4


def _split(table, sort_keys, group_key, folder, parts=PARTS):
    """Write ``table`` as ``parts`` files in arrival order, with rising mtimes."""
    os.makedirs(folder, exist_ok=True)
    order = pc.sort_indices(table, sort_keys=[(k, "ascending") for k in sort_keys])
    table = table.take(order)
    groups = table.column(group_key).to_pylist()
    n = len(groups)
    cuts = [0]
    for i in range(1, parts):
        c = max(cuts[-1], n * i // parts)
        while 0 < c < n and groups[c] == groups[c - 1]:
            c += 1
        cuts.append(c)
    cuts.append(n)
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def arrivals(odd, tmp_path_factory):
    base = tmp_path_factory.mktemp("arrivals")
    users = pq.read_table(f"{odd}/users.parquet")
    sales = pq.read_table(f"{odd}/internet_sales.parquet")
    return {
        "users": _split(users, ["received_at", "batch_id", "line_no"], "batch_id",
                        f"{base}/users_parts"),
        "sales": _split(sales, ["loaded_at", "sales_order_number", "sales_order_line_number"],
                        "loaded_at", f"{base}/sales_parts"),
    }


def _restarted(job, spark, files, tmp_path):
    """Run ``job`` over the first half of ``files``, then over all of them."""
    source = tmp_path / "source"
    source.mkdir()
    root = str(tmp_path / "job")
    half = len(files) // 2
    for f in files[:half]:
        shutil.copy2(f, source)
    job(spark, str(source), root, max_files_per_trigger=1).collect()
    for f in files[half:]:
        shutil.copy2(f, source)
    return job(spark, str(source), root, max_files_per_trigger=1)


SALES_CASES = [
    (S.product_profit_totals_stream, sales_reports.PROFIT_PER_PRODUCT_SQL),
    (S.merge_corrections_stream, loading_jobs.LATEST_LINE_VERSIONS_SQL),
    (S.daily_sales_late_rows_stream, S.DAILY_SALES_LATE_ROWS_SQL),
    (S.customer_arrival_running_sales_stream, S.ARRIVAL_RUNNING_SALES_SQL),
]
USER_CASES = [
    (U.user_first_seen_stream, U.FIRST_ROW_PER_NAME_SQL),
    (U.user_duplicate_alerts_stream, U.NAME_REUSE_ALERTS_SQL),
    (U.user_constraint_monitor_stream, user_reports.USER_CONSTRAINT_BREACHES_SQL),
    (U.user_name_bursts_stream, U.NAME_BURSTS_SQL),
]


@pytest.mark.parametrize("job, sql", SALES_CASES + USER_CASES,
                         ids=[c[0].__name__ for c in SALES_CASES + USER_CASES])
def test_stream_over_parts_with_restart(spark, odd, arrivals, tmp_path, job, sql):
    files = arrivals["sales"] if (job, sql) in SALES_CASES else arrivals["users"]
    assert_same(_restarted(job, spark, files, tmp_path), odd, sql)


def test_streamed_batch_load_matches_sequential_rules(spark, odd, arrivals, tmp_path):
    log = _restarted(U.load_user_batches_stream, spark, arrivals["users"], tmp_path)
    got = {r.batch_id: (r.row_count, r.accepted, r.primary_key_violations,
                        r.not_null_violations, r.max_length_violations) for r in log.collect()}
    expected = sequential_decisions(pq.read_table(f"{odd}/users.parquet").to_pandas())
    assert got == expected


def test_replayed_file_changes_nothing(spark, odd, arrivals, tmp_path):
    """A micro-batch delivering the same rows again leaves the merged table as it was."""
    source = tmp_path / "source"
    source.mkdir()
    for f in arrivals["sales"]:
        shutil.copy2(f, source)
    again = source / "again.parquet"
    shutil.copy2(arrivals["sales"][0], again)
    os.utime(again, (1_800_000_000, 1_800_000_000))
    result = S.merge_corrections_stream(spark, str(source), str(tmp_path / "job"),
                                        max_files_per_trigger=1)
    assert_same(result, odd, loading_jobs.LATEST_LINE_VERSIONS_SQL)


@pytest.mark.parametrize("job, sql, files", [
    (S.customer_arrival_running_sales_stream, S.ARRIVAL_RUNNING_SALES_SQL, "sales"),
    (U.user_duplicate_alerts_stream, U.NAME_REUSE_ALERTS_SQL, "users"),
], ids=["arrival_running_sales", "name_alerts"])
def test_state_snapshots_every_second_epoch(spark, odd, arrivals, tmp_path, job, sql, files):
    def snapshotting(spark, source, root, max_files_per_trigger=None):
        return job(spark, source, root, max_files_per_trigger, snapshot_every=2)
    assert_same(_restarted(snapshotting, spark, arrivals[files], tmp_path), odd, sql)


def _files(spark, rows, schema, folder):
    """One Parquet file per list of rows, arriving in this order."""
    folder.mkdir()
    for k, part in enumerate(rows):
        path = folder / f"part-{k}.parquet"
        pq.write_table(spark.createDataFrame(part, schema).toArrow(), path)
        os.utime(path, (1_700_000_000 + k * 10, 1_700_000_000 + k * 10))
    return str(folder)


def test_a_load_batch_may_span_micro_batches(spark, tmp_path):
    """The second half of batch 2 has a NULL id, so the whole batch is rejected."""
    first, later = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    source = _files(spark, [
        [(1, "heron", None, 1, 1, first), (2, "tern", None, 2, 1, later)],
        [(None, "kestrel", None, 2, 2, later)]], USERS, tmp_path / "in")
    log = U.load_user_batches_stream(spark, source, str(tmp_path / "job"), max_files_per_trigger=1)
    assert {r.batch_id: (r.row_count, r.accepted) for r in log.collect()} == {1: (1, True), 2: (2, False)}


def test_an_on_time_sale_counts_however_late_its_file(spark, tmp_path):
    row = lambda order, hour: tuple(
        {"sales_order_number": order, "sales_order_line_number": 1, "order_date": dt.datetime(2024, 3, hour),
         "loaded_at": dt.datetime(2024, 3, hour, 5), "sales_amount": Decimal(10)}.get(n) for n in INTERNET_SALES.names)
    source = _files(spark, [[row("a", 1), row("b", 20)], [row("c", 1), row("d", 5)]], INTERNET_SALES, tmp_path / "in")
    days = S.daily_sales_late_rows_stream(spark, source, str(tmp_path / "job"), max_files_per_trigger=1).collect()
    assert {r.order_day.day: (r.on_time_sales, r.on_time_rows, r.late_rows) for r in days} == {
        1: (20, 2, 0), 5: (10, 1, 0), 20: (10, 1, 0)}


def test_a_late_batch_joins_two_runs(spark, tmp_path):
    """The sign-ups are made up; 72 hours without one end a run."""
    start = dt.datetime(2024, 3, 1, 23, tzinfo=dt.UTC)
    row = lambda line, hours, user: {"user_id": user, "user_name": "kim", "email": None, "batch_id": 1, "line_no": line,
                                     "received_at": start + dt.timedelta(hours=hours)}
    files = []
    for k, rows in enumerate(([row(1, 0, 5), row(2, 100, 6)], [row(3, 172, 7), row(1, 0, 5)], [row(4, 50, None)])):
        files.append(f"{tmp_path}/{k}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=pa.schema([
            ("user_id", pa.int64()), ("user_name", pa.string()), ("email", pa.string()), ("batch_id", pa.int64()),
            ("line_no", pa.int32()), ("received_at", pa.timestamp("us", "UTC"))])), files[-1])
    source = tmp_path / "source"
    source.mkdir()
    counts = []
    for file in files:
        shutil.copy2(file, source)
        got = U.user_name_bursts_stream(spark, str(source), str(tmp_path / "job")).collect()
        counts.append([(r.sign_ups, r.user_ids) for r in got])
    assert counts == [[], [], [(3, 2)]]
