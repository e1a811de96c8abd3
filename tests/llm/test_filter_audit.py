"""The filter audit against reference SQL on the test tables, and against a plain version on rows made up here."""

from __future__ import annotations

import re
from itertools import permutations

import pytest

from muckshift.llm import filter_audit
from tests.conftest import ODD, SMALL
from tests.support import assert_same_rows, sql_frame

SCHEMA = "doc_id long, text string, source string, good long, row long, region int, A string"


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.01", "odd"])
def test_audit_matches_reference_sql(spark, folder):
    assert_same_rows(filter_audit.document_filter_audit(spark, folder).toPandas(),
                     sql_frame(folder, filter_audit.FILTER_AUDIT_SQL))


def failed(text, doc_id, texts):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {f for f, fails in (
        ("A", len(words) < 50), ("B", 100 * len(set(words)) < 65 * len(words)),
        ("C", 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)), ("D", bool(re.search(r"[#$%&*|]", text))),
        ("E", doc_id is not None and any(i is not None and i < doc_id for i in texts[text]))) if fails}


def test_audit_of_small_rows(spark):
    many = " ".join(f"word{i}" for i in range(60))
    texts = ["", None, "a b", "A B", many, many, many.upper(), many + " $", "x " * 70, "É é " * 3, many + "\x0b#\t" * 40,
             " ".join(f"w{i}" for i in range(100_000))]
    rows = [(i, t, (None, "", "s")[i % 3], 7, 7, 7, "x") for i, t in enumerate(texts)]
    rows += [rows[4], rows[5], (None, many, "s", 7, 7, 7, "x")]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(9)] + [(1, 0, 1), (None, 1, 1), (4, None, None)]
    got = filter_audit.audit_filters(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    by_text = {}
    for row in rows:
        by_text.setdefault(row[1] or "", []).append(row[0])
    good = {i for i, q, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    expected, total = {}, {}
    for part in ("", "s"):
        docs = [(r[0], failed(r[1] or "", r[0], by_text)) for r in rows if (r[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            for step, letter in enumerate(order, 1):
                earlier = set(order[:step - 1])
                removed = [i for i, fails in docs if letter in fails and not fails & earlier]
                expected[part, order, step] = (
                    sum(not fails & (earlier | {letter}) for _, fails in docs), len(removed),
                    sum(letter in fails for _, fails in docs) - len(removed), sum(fails == {letter} for _, fails in docs),
                    sum(i in good for i in removed), sum(i in toxic for i in removed))
                total[part, letter] = total.get((part, letter), 0) + len(removed)
    assert {tuple(r[:3]): tuple(r[3:9]) for r in got} == expected and len(got) == len(expected)
    assert all(r.shapley == total[r.part, r.filter_order[r.step - 1]] for r in got)


def test_audit_of_nothing(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert filter_audit.audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
