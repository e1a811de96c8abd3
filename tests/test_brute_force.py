"""Queries without SQL, checked against plain-Python versions of their rules
over the whole tables, regular and odd."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
import pytest

from muckshift.plans import cards, companies, contracts, fleet, sites
from muckshift.plans.fleet import build_terminals
from muckshift.sources.tables import scan_table, table_path
from tests import brute
from tests.conftest import ODD, SMALL

FOLDERS = pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.01", "odd"])


def read(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(folder, name))


def by_id(df: pd.DataFrame, col: str) -> dict:
    return dict(zip(df["id"], df[col]))


@FOLDERS
def test_site_polygons(spark, folder):
    got = by_id(sites.reproject_site_polygons(spark, folder).toPandas(), "area_range")
    src = read(folder, "tbl_dregs_source_location")
    for site_id, text in zip(src["id"], src["qyscope"]):
        assert brute.close(brute.parsed(got[site_id]), brute.polygon(text)), site_id


@FOLDERS
def test_card_routes(spark, folder):
    got = by_id(cards.reproject_card_routes(spark, folder).toPandas(), "coords")
    src = read(folder, "tbl_twoway_reg_card")
    for card_id, lng, lat in zip(src["id"], src["lng"], src["lat"]):
        assert brute.close(brute.parsed(got[card_id]), brute.routes(lng, lat)), card_id


@FOLDERS
def test_route_text(spark, folder):
    got = by_id(cards.route_text_to_json(spark, folder).toPandas(), "plan_line_desc")
    src = read(folder, "tbl_twoway_reg_card")
    for card_id, text in zip(src["id"], src["drivingline"]):
        assert brute.parsed(got[card_id]) == brute.lines(text), card_id


@FOLDERS
def test_waste_lists(spark, folder):
    got = by_id(contracts.recode_waste_lists(spark, folder).toPandas(), "garbage_type")
    src = read(folder, "tbl_transportation_contract")
    for cid, text in zip(src["id"], src["garbagetype"]):
        assert got[cid] == brute.waste(text), (cid, text)


@FOLDERS
def test_company_points(spark, folder):
    got = companies.reproject_company_points(spark, folder).toPandas().set_index("id")
    src = read(folder, "tbl_enterprise_info")
    for cid, lng, lat in zip(src["id"], src["lng"], src["lat"]):
        x, y = brute.number(lng), brute.number(lat)
        want = brute.shift(x, y) if x is not None and y is not None else [None, None]
        have = [got.at[cid, "lng_shifted"], got.at[cid, "lat_shifted"]]
        have = [None if pd.isna(v) else v for v in have]
        assert brute.close(have, want), cid


@FOLDERS
def test_latest_register_cards(spark, folder):
    got = cards.latest_register_cards(spark, folder).toPandas()
    src = read(folder, "tbl_twoway_reg_card")
    src = src[src["applyid"].notna()]
    groups = defaultdict(list)
    for row in src.itertuples(index=False):
        cid = None if pd.isna(row.cid) else int(row.cid)
        groups[(cid, row.applyid)].append(row)
    assert len(got) == len(groups)
    for row in got.itertuples(index=False):
        cid = None if pd.isna(row.cid) else int(row.cid)
        members = groups[(cid, row.applyid)]
        assert row.cards_in_group == len(members)
        times = [brute.seconds(m.addtime) for m in members]
        best = max((t for t in times if t is not None), default=None)
        kept = next(m for m in members if m.id == row.id)
        assert kept.addtime == row.addtime
        assert brute.seconds(kept.addtime) == best


@FOLDERS
def test_terminals(spark, folder):
    got = build_terminals(scan_table(spark, folder, "tbl_devinfo"),
                          scan_table(spark, folder, "tbl_uservehicle")).toPandas()
    devices = read(folder, "tbl_devinfo")
    bridge = read(folder, "tbl_uservehicle")
    assert sorted(got["terminal_id"]) == sorted(devices["devid"].unique())
    for row in got.itertuples(index=False):
        mine = devices[devices["devid"] == row.terminal_id]
        times = [brute.seconds(t, date_only=False) for t in mine["addtime"]]
        best = max((t for t in times if t is not None), default=None)
        assert brute.seconds(row.add_date, date_only=False) == best
        owners = sorted(g for g in bridge[bridge["devid"] == row.terminal_id]["grpid"] if g is not None)
        assert row.enterprise_id == (owners[0] if owners else None)
        assert row.dept_id == 2


@FOLDERS
def test_latest_device_positions(spark, folder):
    got = fleet.latest_device_positions(spark, folder).toPandas()
    src = read(folder, "tbl_posinfo")
    best = src.sort_values(["time", "recvtime"]).groupby("devid").tail(1).set_index("devid")
    assert sorted(got["devid"]) == sorted(best.index)
    for row in got.itertuples(index=False):
        want = best.loc[row.devid]
        assert row.time == want["time"] and row.recvtime == want["recvtime"]
