"""The Merkle manifest against a plain version that builds all levels in memory, on rows made up for the test."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from muckshift.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, root string, tree long"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def climb(nodes):
    """The root, and for each node its siblings from the lowest level up, as (left, right)."""
    paths, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, merged = [], []
        for i in range(0, len(nodes), 2):
            run = nodes[i:i + 2]
            for j, members in enumerate(groups[i:i + 2]):
                for member in members:
                    paths[member].append(("".join(run[:j]), "".join(run[j + 1:])))
            above.append(digest(*run))
            merged.append(sum(groups[i:i + 2], []))
        nodes, groups = above, merged
    return nodes[0], paths


def expected(rows):
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:5]))):
        trees.setdefault(row[2], []).append(row)
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = [climb([leaf(*r[:5]) for r in trees[lang]]) for lang in langs]
    root, tops = climb([subroot for subroot, _ in built])
    for lang, (subroot, paths), top in zip(langs, built, tops):
        for row, path in zip(trees[lang], paths):
            doc_id, text, _, source, n_chars = row[:5]
            if doc_id is not None and n_chars is not None and zlib.crc32(str(doc_id).encode()) % 7 == 0:
                n_chars += 1
            node = leaf(doc_id, text, lang, source, n_chars)
            for left, right in path + top:
                node = digest(left, node, right)
            yield (doc_id, leaf(*row[:5]), subroot, root, digest(*[a + b for a, b in path + top]), node, node == root)


@pytest.mark.parametrize("height", [1, 3, 10])
def test_proofs(spark, monkeypatch, height):
    monkeypatch.setattr(manifest, "BLOCK_HEIGHT", height)
    rows = [(i, f"text {i}" if i % 5 else None, (None, "en", "en", "en", "é")[i % 5], "s" if i % 3 else None,
             None if i % 14 == 0 else i, "x", "y", 3) for i in range(90)]
    rows += [rows[7], rows[7], (None, "no id", "en", "s", 1, "x", "y", 3), (200, "é" * 100_000, "lone", "s", 1, "x", "y", 3)]
    got = manifest.prove_rows(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected(rows)))
    assert {r.verified for r in got} == {True, False}


def test_one_row_and_none(spark):
    one = manifest.prove_rows(spark.createDataFrame([(1, "a", None, None, 1, "", "", 0)], SCHEMA)).collect()
    assert one[0].leaf == one[0].subroot == one[0].root and one[0].proof_sha256 == digest()
    assert manifest.prove_rows(spark.createDataFrame([], SCHEMA)).count() == 0


def test_places_in_the_log():
    for count in range(1, 40):
        height = (count - 1).bit_length()
        log = manifest.append_log([digest(str(i)) for i in range(count)], height)
        level = [digest(str(i)) for i in range(count)]
        for h in range(height + 1):
            assert [log[manifest.log_position(count, h, i)] for i in range(len(level))] == level
            level = [digest(*level[i:i + 2]) for i in range(0, len(level), 2)]
