"""Components of documents whose shingle sets are similar, from signatures that similar sets share.

All documents with a signature form a group, and groups can be very large.
Testing all pairs of a group would take the square of its size, so each
member is compared with the group's hub, its smallest set. What is left
follows from this: if a member is not similar to the hub, then it can only be
similar to members with which it shares a shingle that the hub lacks. For the
common part of two such sets would lie in the hub, and the hub is no larger
than either. Few members share such a shingle. A task finds them in its own
run of members; if a hub has several runs, then those with a common shingle
form new groups, as long as these join documents not yet known to belong
together. In the end no link between two components is left untested.

Many documents only share a passage. Sketches, as long as the sets need them,
reject a member that is similar to no other of its group before any text is moved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from muckshift.llm.common import likely_matches, stored, with_group_values
from muckshift.llm.groups import components
from muckshift.llm.words import WordTable, chunks, scramble

#: Members of a group, and their shingles, that one run of comparisons holds at a time, about.
RUN_MEMBERS, RUN_SHINGLES = 20_000, 4_000_000
#: Least length of a parity sketch, in 64-bit words; it is a power of two.
SKETCH_WORDS = 8

_ODD = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
#: Gives the signatures of each set of sorted distinct shingle hashes.
Signatures = Callable[[list[np.ndarray]], list[np.ndarray]]


def shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingle hashes: runs of ``width`` words, or all words if there are fewer."""
    table = WordTable(texts)
    words = table.hashes()
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width):
        runs = (runs + words[i:i + len(runs)]) * _ODD[i % 3]
    runs = scramble(runs)
    for start, end in zip(table.bounds[:-1], table.bounds[1:], strict=True):
        if end - start >= width:
            yield np.unique(runs[start:end - width + 1])
        else:
            short = np.full(int(end > start), end - start, np.uint64)
            for i in range(start, end):
                short = scramble(short * _ODD[1] + words[i:i + 1])
            yield short


def long_lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *rows])))


def node_number(shingles: np.ndarray) -> int | None:
    """A number for the set: equal sets have equal ones, the empty set has none."""
    if not len(shingles):
        return None
    total = np.sum(scramble(shingles + _ODD[1]), keepdims=True)
    return int(scramble(total + np.full(1, len(shingles), np.uint64) * _ODD[2]).view(np.int64)[0])


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """A bit for each class of shingles, on if the set has an odd number of that class.

    Two sets differ in at least as many shingles as their sketches do in bits.
    There are no fewer bits than shingles, since a short sketch of a large set
    differs from any other in about half its bits, which rejects nothing. A
    sketch is brought to half its length by XOR of its halves.
    """
    bits = max(64 * SKETCH_WORDS, 1 << (len(shingles) - 1).bit_length())
    classes = (shingles & np.uint64(bits - 1)).astype(int)
    return np.packbits((np.bincount(classes, minlength=bits) & 1).astype(bool)).view(np.int64)


def document_sets(docs: DataFrame, width: int, signatures: Signatures) -> DataFrame:
    """For each row of ``docs`` (``id``, ``text``) its ``n_shingles`` and the set's ``node``, ``sketch`` and ``signatures``.

    Of equal sets that a task meets, only the first one with an id has signatures.
    """
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            has_id = batch.column(0).is_valid().to_pylist()
            sizes, nodes, sketches, posted = [], [], [], []
            for first, texts in chunks(t.as_py() for t in batch.column(2)):
                sets = list(shingle_sets(texts, width))
                sizes += map(len, sets)
                nodes += map(node_number, sets)
                sketches += map(parity_sketch, sets)
                for i in range(first, len(nodes)):
                    if nodes[i] in met or not has_id[i]:
                        sets[i - first] = np.zeros(0, np.uint64)
                    else:
                        met.add(nodes[i])
                posted += [keys.view(np.int64) for keys in signatures(sets)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 long_lists(sketches), long_lists(posted)],
                ["id", "text_key", "n_shingles", "node", "sketch", "signatures"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary")).mapInArrow(
        described, f"id {kind}, text_key long, n_shingles long, node long, sketch array<long>, signatures array<long>")


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which elements of ``b`` are in ``a``; both are sorted and not empty."""
    return a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b


def _similar(a: int, b: int, common: int, similarity: float) -> bool:
    return common >= similarity * (a + b - common) - 1e-9


def _prefix(shingles: np.ndarray, in_hub: np.ndarray, hub_size: int, similarity: float) -> int:
    """How many of the shingles that the hub lacks are sure to hold one of any similar set's own.

    Two similar sets share at least ``needed`` of these shingles. So if both
    have them in a common order, whatever it is, their first ones overlap
    even without the last of them.
    """
    size, common, share = len(shingles), int(in_hub.sum()), similarity / (1 + similarity)
    needed = max(1, ceil(share * (size + max(hub_size, similarity * size)) - 1e-6) - common)
    if _similar(size, hub_size, common, similarity):
        needed = max(needed, ceil(share * (size - hub_size) - 1e-6))
    return max(0, size - common - needed + 1)


def _rarest_first(outside: list[np.ndarray]) -> list[np.ndarray]:
    """Numbers for the shingles of several sets, each set's rarest ones first, so that their prefixes seldom meet."""
    if not sum(map(len, outside)):
        return outside
    _, places, counts = np.unique(np.concatenate(outside), return_inverse=True, return_counts=True)
    ranks = np.empty(len(counts), np.int64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    return [np.sort(part) for part in np.split(ranks[places], np.cumsum([len(o) for o in outside[:-1]]))]


def run_links(sets: list[np.ndarray], similarity: float) -> tuple[list[int], list[np.ndarray]]:
    """A number for each set of a run, equal for sets that links connect; the first set is the hub.

    Also returns, for each set but the hub, the shingles by which to look for
    similar sets elsewhere. Pairs that are connected already are not tested.
    """
    hub, group, outside, lengths = sets[0], list(range(len(sets))), [], []

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    for i, shingles in enumerate(sets[1:], 1):
        in_hub = _common(hub, shingles)
        outside.append(shingles[~in_hub])
        lengths.append(_prefix(shingles, in_hub, len(hub), similarity))
        if _similar(len(hub), len(shingles), int(in_hub.sum()), similarity):
            group[i] = 0
    holders: dict[int, list[int]] = {}
    for i, (ranks, length) in enumerate(zip(_rarest_first(outside), lengths, strict=True), 1):
        near = set()
        for key in ranks[:length].tolist():
            earlier = holders.setdefault(key, [])
            near.update(earlier)
            earlier.append(i)
        for j in sorted(near):
            small, large = sorted((len(sets[i]), len(sets[j])))
            if (top(i) != top(j) and small >= similarity * large - 1e-9
                    and _similar(small, large, int(_common(sets[i], sets[j]).sum()), similarity)):
                group[top(i)] = top(j)
    return [top(i) for i in range(len(sets))], [o[:n] for o, n in zip(outside, lengths, strict=True)]


def _compare(rows: DataFrame, width: int, similarity: float) -> DataFrame:
    """Connect the similar texts of each run of rows, which begins with its hub.

    Returns each ``node`` with the ``least`` one that links of the run lead
    to, its ``size``, and, if the hub has ``more`` runs, the member's ``keys``.
    """
    def solved(nodes: list[int], sets: list[np.ndarray], more: bool) -> pa.RecordBatch:
        groups, partners = run_links(sets, similarity) if sets else ([], [])
        least: dict[int, int] = {}
        for node, group in zip(nodes, groups, strict=True):
            least[group] = min(node, least.get(group, node))
        hub = np.array(nodes[:1]).view(np.uint64)
        keys = [scramble(p * _ODD[0] + hub).view(np.int64) for p in partners] if more else [np.zeros(0, np.int64)] * len(partners)
        return pa.RecordBatch.from_arrays(
            [pa.array(nodes, pa.int64()), pa.array([least[g] for g in groups], pa.int64()),
             pa.array(map(len, sets), pa.int64()), long_lists([np.zeros(0, np.int64), *keys][:len(nodes)])],
            ["node", "least", "size", "keys"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, sets, is_split = [], [], False
        for batch in batches:
            hubs, members, more = (batch.column(c).to_pylist() for c in (0, 1, 2))
            for first, texts in chunks(t.as_py() for t in batch.column(3)):
                for i, shingles in enumerate(shingle_sets(texts, width), first):
                    if members[i] == hubs[i]:
                        yield solved(nodes, sets, is_split)
                        nodes, sets, is_split = [], [], more[i]
                    nodes.append(members[i])
                    sets.append(shingles)
        yield solved(nodes, sets, is_split)

    return rows.select("hub", "node", "more", F.col("text").cast("binary")).mapInArrow(
        compare, "node long, least long, size long, keys array<long>")


def _groups(members: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Each member (``node``, ``size``) of a group that joins several labels with the group's ``hub``, itself a member.

    ``members`` has ``key``, ``node`` and ``size``. There are far more of them
    than of anything else here, so they are shuffled only once.
    """
    label = F.col("node")
    if labels is not None:
        members, label = members.join(labels, "node", "left"), F.coalesce("label", "node")
    group = Window.partitionBy("key")
    grouped = members.withColumns({
        "hub": F.first("node").over(group.orderBy("size", "node")),
        "_first": F.min(label).over(group), "_last": F.max(label).over(group)})
    return stored(grouped.where("_first < _last").select("hub", "node", "size").distinct(), "linking")


def _runs(grouped: DataFrame) -> DataFrame:
    """Deal the members of each ``hub`` to runs; a large group has ``more`` than one, each with the hub."""
    large = stored(grouped.groupBy("hub").agg(F.ceil(F.greatest(
        F.count("*") / RUN_MEMBERS, F.sum("size") / RUN_SHINGLES)).alias("_runs")).where("_runs > 1"), "linking")
    dealt = grouped.join(large, "hub", "left").withColumn("more", F.col("_runs").isNotNull())
    runs = F.when(F.col("node") == F.col("hub"), F.sequence(F.lit(0), F.coalesce("_runs", F.lit(1)) - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("node"), F.coalesce("_runs", F.lit(1)))))
    return dealt.select("hub", "node", "size", "more", F.explode(runs).alias("run"))


def near_others(sizes: np.ndarray, sketches: Sequence[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets may be similar to another one, by their sizes and sketches (64-bit words each).

    Two sketches are compared at the length of the shorter one.
    """
    near, share = np.zeros(len(sizes), bool), (1 - similarity) / (1 + similarity)
    lengths = np.array([len(s) for s in sketches])
    for length in np.unique(lengths):
        largest = sizes[lengths == length].max()
        others = np.flatnonzero((lengths >= length) & (similarity * sizes <= largest + 1e-9))
        words = np.stack([np.bitwise_xor.reduce(sketches[i].reshape(-1, length)) for i in others], axis=1)
        theirs, shorter = sizes[others], np.flatnonzero(lengths[others] == length)
        step = max(1, 1_000_000 // words.size)
        for start in range(0, len(shorter), step):
            rows = shorter[start:start + step]
            rows = rows[~near[others[rows]]]
            bits = np.bitwise_count(words[:, rows, None] ^ words[:, None]).sum(axis=0, dtype=np.uint32)
            own = theirs[rows, None]
            close = (bits <= (own + theirs) * share + 1e-9) & (
                np.minimum(own, theirs) >= similarity * np.maximum(own, theirs) - 1e-9)
            close[np.arange(len(rows)), rows] = False
            near[others[rows[close.any(axis=1)]]] = True
            near[others[close.any(axis=0)]] = True
    return near


def _candidates(runs: DataFrame, described: DataFrame, similarity: float) -> DataFrame:
    """The rows of ``runs`` without members that are similar to no other of their group, and groups without pairs.

    A group of several runs stays whole, since no task sees all of it.
    """
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            waiting = pa.Table.from_batches([batch] if waiting is None else [*waiting.to_batches(), batch])
            hubs, numbers = waiting.column("hub").to_numpy(), waiting.column("run").to_numpy()
            starts = np.flatnonzero(np.diff(hubs, prepend=hubs[:1] - 1) | np.diff(numbers, prepend=numbers[:1]))
            yield from chosen(waiting.slice(0, starts[-1]), starts)
            waiting = waiting.slice(starts[-1])
        if waiting is not None:
            yield from chosen(waiting, np.zeros(1, int))

    def chosen(rows: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not len(rows):
            return
        hubs, nodes, sizes, more = (rows.column(c).to_numpy() for c in ("hub", "node", "size", "more"))
        words = rows.column("sketch").combine_chunks()
        ends = np.cumsum(words.value_lengths().to_numpy())
        sketches = np.split(words.flatten().to_numpy().view(np.uint64), ends[:-1])
        stays = more.copy()
        for start, end in zip(starts, [*starts[1:], len(rows)], strict=True):
            if start < end and not more[start]:
                near = near_others(sizes[start:end], sketches[start:end], similarity)
                stays[start:end] = near | (near.any() & (nodes[start:end] == hubs[start:end]))
        yield from rows.drop_columns(["size", "sketch"]).filter(pa.array(stays)).to_batches()

    sketches = described.where("node is not null").groupBy("node").agg(F.first("sketch").alias("sketch"))
    return stored(runs.join(sketches, "node").select("hub", "node", "size", "more", "run", "sketch")
                  .repartition("hub", "run").sortWithinPartitions("hub", "run")
                  .mapInArrow(kept, "hub long, node long, more boolean, run long"), "linking")


def _without_covered(runs: DataFrame) -> DataFrame:
    """Leave out each hub whose whole group is also in the group of another hub, where its pairs are compared.

    A hub is the smallest set of its group, so the other hub is smaller
    still, and no two hubs can stand in for each other.
    """
    whole = runs.where("not more").select("hub", "node")
    sizes = whole.groupBy("hub").agg(F.count("*").alias("_members"))
    others = stored(whole.where("node <> hub").join(sizes, "hub").groupBy("node").agg(
        F.max(F.struct("_members", "hub")).alias("_other")).select(F.col("node").alias("hub"), F.col("_other.hub").alias("_other"))
        .join(sizes.select("hub"), "hub"), "linking")
    elsewhere = whole.select(F.col("hub").alias("_other"), "node")
    alone = whole.join(others, "hub").join(elsewhere, ["_other", "node"], "left_anti").select("hub").distinct()
    covered = stored(others.select("hub").join(alone, "hub", "left_anti"), "linking")
    return stored(runs.join(covered.withColumn("more", F.lit(False)), ["hub", "more"], "left_anti")
                  .select("hub", "node", "more", "run"), "linking")


def _with_texts(docs: DataFrame, described: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of ``members``, each with a text of its ``node``."""
    one = described.where("id is not null").join(members.select("node").distinct(), "node").groupBy("node").agg(
        F.min(F.struct("id", "text_key")).alias("_one")).select("node", "_one.*")
    wanted = stored(members.join(one, "node"), "linking")
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    # A merge join leaves the rows where their repetitions meet, so dropping these takes no other shuffle of texts.
    return (likely_matches(keyed, wanted, ["id", "text_key"]).join(wanted.hint("merge"), ["id", "text_key"])
            .dropDuplicates(["id", "text_key", "hub", "run", "node"]).select("hub", "node", "more", "run", "text"))


def linked_groups(docs: DataFrame, width: int, similarity: float, signatures: Signatures, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: its ``n_shingles`` and ``component_id``, the least id that links lead to.

    Two documents are linked when the Jaccard similarity of their sets of
    ``width``-word shingles is ``similarity`` or more and they share one of
    the ``signatures``. Documents without words, NULL texts included, are
    linked with nothing. Repeated rows are linked as copies. A NULL id is no
    group's least. An empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = stored(document_sets(docs, width, signatures), "linking")
    members = described.where("node is not null and id is not null").select(
        F.explode("signatures").alias("key"), "node", F.col("n_shingles").alias("size"))
    links = labels = None
    while (not (grouped := _groups(members, labels)).isEmpty()
           and not (chosen := _candidates(_runs(grouped), described, similarity)).isEmpty()):
        rows = (_with_texts(docs, described, _without_covered(chosen)).repartition("hub", "run")
                .sortWithinPartitions("hub", "run", F.col("node") != F.col("hub")))
        compared = stored(_compare(rows, width, similarity), "linking")
        found = compared.where("node <> least").select(F.col("node").alias("a"), F.col("least").alias("b"))
        if not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            labels = components(links)
        members = compared.select(F.explode("keys").alias("key"), "node", "size")
    grouped = described.drop("signatures", "sketch")
    grouped = grouped.withColumn("label", F.col("node")) if labels is None else grouped.join(
        labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    rows = stored(grouped.select("id", "n_shingles", "label"), "linking")
    return with_group_values(rows, "label", "linking", least=F.min("id")).select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("least", "id").alias("component_id"))
