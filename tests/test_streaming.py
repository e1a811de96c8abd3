"""Streams over the report feed: stop and restart, replayed batches, late
and resent reports; results equal the batch rules over all reports."""

from __future__ import annotations

import datetime as dt

import pytest
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from muckshift.sources.tables import table_path
from muckshift.streaming import positions
from tests.conftest import SMALL

KEY = ["devid", "time", "lng", "lat", "speed", "direction"]


def feed(folder: str, chunks: int) -> list[pa.Table]:
    """The report table cut into arrival-ordered chunks, plus one more chunk
    of made-up reports: a copy of an early report received earlier than the
    stored one, a report days late and one from a broken clock."""
    table = pq.read_table(table_path(folder, "tbl_posinfo"))
    step = -(-table.num_rows // chunks)
    parts = [table.slice(i, step) for i in range(0, table.num_rows, step)]
    first = table.slice(0, 1).to_pylist()[0]
    earlier_copy = dict(first, recvtime=first["recvtime"] - dt.timedelta(seconds=3))
    late = dict(first, time=first["time"] - dt.timedelta(days=3), lng=None, speed=None)
    broken = dict(first, time=dt.datetime(2000, 1, 1, 0, 0, 7))
    parts.append(pa.Table.from_pylist([earlier_copy, late, late, broken], schema=table.schema))
    return parts


def write_parts(parts: list[pa.Table], folder: str, start: int, stop: int) -> None:
    os.makedirs(folder, exist_ok=True)
    for n in range(start, stop):
        pq.write_table(parts[n], os.path.join(folder, f"part-{n:04d}.parquet"))


def expected_reports(parts: list[pa.Table]) -> pd.DataFrame:
    everything = pa.concat_tables(parts).to_pandas()
    grouped = everything.groupby(KEY, dropna=False, as_index=False)["recvtime"].min()
    return grouped


def as_rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(None if pd.isna(v) else v for v in rec))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def test_ingest_survives_restart_and_replay(spark, scratch):
    parts = feed(SMALL, 5)
    source, table, ckpt = f"{scratch}/feed", f"{scratch}/positions", f"{scratch}/ckpt"
    write_parts(parts, source, 0, 3)
    positions.ingest_positions(spark, source, table, ckpt, max_files_per_trigger=1).awaitTermination()
    write_parts(parts, source, 3, len(parts))
    positions.ingest_positions(spark, source, table, ckpt, max_files_per_trigger=2).awaitTermination()
    # A batch applied a second time, as after a failure before its commit.
    replay = positions.distinct_reports(spark.read.parquet(f"{source}/part-0001.parquet"))
    positions.merge_reports(replay, table, f"{scratch}/staging-replay")
    got = positions.read_positions_table(spark, table).toPandas()
    want = expected_reports(parts)
    cols = KEY + ["recvtime"]
    assert as_rows(got, cols) == as_rows(want, cols)
    assert all(got["day"] == got["time"].dt.date)


def test_latest_stream_matches_batch_rule(spark, scratch):
    parts = feed(SMALL, 4)
    source, table, ckpt = f"{scratch}/feed", f"{scratch}/latest", f"{scratch}/ckpt"
    write_parts(parts, source, 0, 2)
    positions.track_latest_positions(spark, source, table, ckpt, max_files_per_trigger=1).awaitTermination()
    write_parts(parts, source, 2, len(parts))
    positions.track_latest_positions(spark, source, table, ckpt, max_files_per_trigger=1).awaitTermination()
    got = positions.read_latest_table(spark, table).toPandas()
    everything = pa.concat_tables(parts).to_pandas()
    best = everything.sort_values(["time", "recvtime"]).groupby("devid").tail(1)
    assert sorted(got["devid"]) == sorted(best["devid"])
    merged = got.merge(best, on="devid", suffixes=("", "_want"))
    assert (merged["time"] == merged["time_want"]).all()
    assert (merged["recvtime"] == merged["recvtime_want"]).all()


def test_daily_activity_and_active_terminals(spark):
    reports = positions.ingest_positions_stream(spark, SMALL)
    daily = positions.daily_activity(reports).toPandas()
    src = pd.read_parquet(table_path(SMALL, "tbl_posinfo")).drop_duplicates(KEY)
    src["day"] = src["time"].dt.date
    want = src.groupby(["devid", "day"]).agg(reports=("time", "size"), first_time=("time", "min"),
                                              last_time=("time", "max"), max_speed=("speed", "max"))
    got = daily.set_index(["devid", "day"]).sort_index()
    assert len(got) == len(want)
    assert (got["reports"] == want["reports"].reindex(got.index)).all()
    assert (got["first_time"] == want["first_time"].reindex(got.index)).all()
    active = positions.active_terminals_daily_approx(spark, SMALL).toPandas().set_index("day")
    exact = src.groupby("day")["devid"].nunique()
    assert sorted(active.index) == sorted(exact.index)
    for day, n in exact.items():
        est = active.at[day, "active_terminals"]
        assert est == n if n <= 100 else abs(est - n) <= 0.05 * n


def test_active_terminals_counts_every_day(spark):
    day = dt.datetime(2024, 3, 1, 8, 0)
    rows = []
    # Three consecutive days, a gap, a lone day and a report with no time.
    for offset, terminals in ((0, 3), (1, 5), (2, 2), (9, 4)):
        for n in range(terminals):
            for copy in range(3):
                rows.append((f"d{n}", day + dt.timedelta(days=offset, minutes=copy)))
    rows.append(("d7", None))
    reports = spark.createDataFrame(rows, "devid string, time timestamp_ntz")
    want = {dt.date(2024, 3, 1): 3, dt.date(2024, 3, 2): 5, dt.date(2024, 3, 3): 2,
            dt.date(2024, 3, 10): 4, None: 1}
    got = {r["day"]: r["active_terminals"] for r in positions.active_terminals_per_day(reports).collect()}
    assert got == want


def _report(terminal, hour, received, day=1):
    start = dt.datetime(2024, 3, day)
    return (terminal, 113.6, 34.7, 20.0, 90, start + dt.timedelta(hours=hour), start + dt.timedelta(hours=received))


REPORTS = "devid string, lng double, lat double, speed double, direction int, time timestamp_ntz, recvtime timestamp_ntz"


def _stop_before_new_part(monkeypatch):
    """Let the next rewrite remove the old part and stop there."""
    import shutil

    finish = positions._finish_staged

    def stopped(spark, schema, staging_path, table_path, part):
        if positions.path_exists(spark, f"{staging_path}/_SUCCESS"):
            for row in spark.read.parquet(staging_path).select(part).distinct().collect():
                shutil.rmtree(f"{table_path}/{part}={row[0]}")
            monkeypatch.setattr(positions, "_finish_staged", finish)
            raise RuntimeError("stopped")

    monkeypatch.setattr(positions, "_finish_staged", stopped)


def test_ingest_survives_a_stop_while_a_day_is_replaced(spark, scratch, monkeypatch):
    table, staging = f"{scratch}/stopped-days", f"{scratch}/stopped-days-staging"
    first = spark.createDataFrame([_report("a", 1, 5), _report("b", 1, 2), _report("c", 2, 3)], REPORTS)
    positions.merge_reports(positions.distinct_reports(first), table, f"{staging}/0")
    again = positions.distinct_reports(spark.createDataFrame([_report("a", 1, 4), _report("d", 3, 4)], REPORTS))
    _stop_before_new_part(monkeypatch)
    with pytest.raises(RuntimeError, match="stopped"):
        positions.merge_reports(again, table, f"{staging}/1")
    positions.merge_reports(again, table, f"{staging}/1")
    got = {(r.devid, r.recvtime.hour) for r in positions.read_positions_table(spark, table).collect()}
    assert got == {("a", 4), ("b", 2), ("c", 3), ("d", 4)}


def test_latest_positions_survive_a_stop_while_a_bucket_is_replaced(spark, scratch, monkeypatch):
    table, staging = f"{scratch}/stopped-latest", f"{scratch}/stopped-latest-staging"
    first = spark.createDataFrame([_report(t, 1, 2) for t in "abcdef"], REPORTS)
    positions.upsert_latest(first, table, f"{staging}/0", buckets=1)
    newer = spark.createDataFrame([_report("a", 5, 6)], REPORTS)
    _stop_before_new_part(monkeypatch)
    with pytest.raises(RuntimeError, match="stopped"):
        positions.upsert_latest(newer, table, f"{staging}/1", buckets=1)
    positions.upsert_latest(newer, table, f"{staging}/1", buckets=1)
    got = {r.devid: r.time.hour for r in positions.read_latest_table(spark, table).collect()}
    assert got == {"a": 5, "b": 1, "c": 1, "d": 1, "e": 1, "f": 1}
