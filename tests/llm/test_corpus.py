"""Corpus operators on small rows made up for the tests, against plain versions of their rules."""

from __future__ import annotations

import hashlib
import os
import random
import re
import sys
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from muckshift.llm import (circulant, common, copies, languages, linking, mixture, neighbours, packing,
                           pages, shards, tool_calls, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, score string, start string"
WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so", "ti") for b in ("ban", "der", "fin", "gol", "hup", "jas")]


def sentence(order, count):
    return " ".join(order.choice(WORDS) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, NULLs, blanks, repeated rows, a long text and columns named like the operators' own."""
    order = random.Random(4)
    texts = [sentence(order, order.randint(1, 120)) for _ in range(60)]
    texts += [texts[i].upper() for i in range(8)] + ["", " \n", None, "É", "é", "one two", "One  two", "a b c"]
    for i in range(30, 40):
        words = sentence(order, 100).split()
        texts += [" ".join(words), " ".join(words[:50] + ["other"] + words[51:])]
    texts.append(sentence(order, 30_000))
    found = [(i, t, None if i % 9 == 0 else "en", None if i % 11 == 0 else f"s{i % 4}", 1, "x", "y", "z")
             for i, t in enumerate(texts)]
    return [*found, found[3], (None, "no id", "en", "s1", 1, "x", "y", "z"), (None, texts[5], "en", "s1", 1, "x", "y", "z")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def plain(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_copies(docs, rows, nothing):
    groups = {}
    for row in rows:
        groups.setdefault(plain(row[1]), []).append(row[0])
    got = copies.copy_groups(docs).collect()
    assert len(got) == len(rows) and sum(r.kept for r in got) == len(groups)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in got:
        ids = by_digest[r.text_sha256]
        assert r.group_size == len(ids) and r.keep_id == max((i for i in ids if i is not None), default=None)
        assert not r.kept or r.doc_id == r.keep_id
    left = copies.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(plain(r.text) for r in left.collect()) == sorted(groups)
    assert copies.copy_groups(nothing).count() == copies.drop_copies(nothing).count() == 0


def brute_groups(rows, width, similarity):
    sets = []
    for row in rows:
        words = plain(row[1]).encode().split()
        sets.append(set(zip(*[words[i:] for i in range(width)])) or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= similarity * len(a | sets[j]) - 1e-9 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted((r[0] or -1, len(s), -1 if least[g] is None else least[g]) for r, s, g in zip(rows, sets, group))


def test_circulant_near_duplicates(docs, rows, nothing):
    got = circulant.near_duplicates(docs, 4, 0.8).collect()
    assert sorted((r[0] or -1, r[1], -1 if r[2] is None else r[2]) for r in got) == brute_groups(rows, 4, 0.8)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert circulant.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize(("groups", "run"), [(circulant.near_duplicates, 2_000)])
def test_many_variants_of_one_text(spark, monkeypatch, groups, run):
    """Variants of variants, some cut short: chains of links, and many members that no link joins to the hub."""
    order = random.Random(8)
    texts = [sentence(order, 90).split()]
    for _ in range(700):
        words = list(texts[0] if order.random() < 0.7 else order.choice(texts))
        for _ in range(order.choice((1, 1, 2, 4, 8))):
            words[order.randrange(len(words))] = order.choice(WORDS)
        texts.append(words[:len(words) - order.choice((0, 0, 0, 1, 5))])
    rows = [(i, " ".join(words)) for i, words in enumerate(texts, 1)]
    monkeypatch.setattr(linking, "RUN_MEMBERS", run)
    got = groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 3, 0.9).collect()
    assert sorted(tuple(r[:3]) for r in got) == brute_groups(rows, 3, 0.9)
    assert 10 < len({r.component_id for r in got}) < 600


def test_sketches_reject_only_sets_without_a_similar_one():
    order = np.random.default_rng(3)
    sets = [np.unique(order.integers(0, 2**64, order.integers(20, 400), np.uint64)) for _ in range(150)]
    for one in sets[:60]:  # near copies and sets that only share a half
        sets.append(np.unique(np.concatenate([one[len(one) // order.choice((2, 12)):], order.integers(0, 2**64, 2, np.uint64)])))
    near = linking.near_others(np.array([len(s) for s in sets]),
                               np.stack([linking.parity_sketch(s) for s in sets]).view(np.uint64), 0.8)
    similar = [any(a is not b and len(np.intersect1d(a, b)) >= 0.8 * len(np.union1d(a, b)) for b in sets) for a in sets]
    assert 10 < sum(similar) < 200 and all(near[similar])
    assert near.sum() < sum(similar) + 20


def test_sketches_reject_large_sets_and_compare_different_lengths():
    """Sets of thousands of shingles that only share a part are rejected; similar ones stay, whatever their sketches' lengths."""
    order = np.random.default_rng(9)
    part = order.integers(0, 2**64, 1_500, np.uint64)
    sets = [np.unique(np.concatenate([part, order.integers(0, 2**64, 1_000 + 150 * i, np.uint64)])) for i in range(20)]
    pair = np.unique(order.integers(0, 2**64, 4_200, np.uint64))
    sets += [pair, order.permutation(pair)[:4_000]]
    sketches = [linking.parity_sketch(s).view(np.uint64) for s in sets]
    assert len(sketches[-1]) < len(sketches[-2])
    near = linking.near_others(np.array([len(s) for s in sets]), sketches, 0.9)
    assert np.flatnonzero(near).tolist() == [20, 21]


def test_equal_sets_post_signatures_once(spark):
    rows = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (2, "A b  c"), (3, "d"), (4, None)],
                                 "id long, text string").coalesce(1)
    found = linking.document_sets(rows, 2, lambda sets: sets).select("id", F.size("signatures")).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 2), (2, 0), (3, 1), (4, 0), (None, 0)]


def test_likely_matches_lose_no_partner_and_keep_few_others(spark):
    rows = spark.range(20_000).selectExpr("if(id = 7, null, id) as id", "id % 3 as part", "repeat('a ', 9) as text")
    keys = rows.where("id % 40 = 0").select("id", "part")
    found = common.likely_matches(rows, keys, ["id", "part"])
    assert found.columns == rows.columns
    assert found.join(keys, ["id", "part"]).count() == 500
    assert found.count() < 500 + 2_000
    assert common.likely_matches(rows, keys.limit(0), ["id", "part"]).count() == 0


def test_mixture(docs, rows, nothing):
    got = mixture.mixed_words(docs).collect()
    sizes = {}
    for row in rows:
        sizes[row[3]] = sizes.get(row[3], 0) + len(re.findall(r"[^\x20\x09-\x0D]+", row[1] or ""))
    names = sorted((n for n in sizes if n is not None)) + [None]
    weights = {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}
    targets, total = {}, 1.5 * sum(sizes.values())
    while True:
        rest = {n for n in names if n not in targets}
        level = (total - sum(targets.values())) / sum(weights[n] for n in rest)
        over = {n for n in rest if level * weights[n] > 2 * sizes[n]}
        if not over:
            targets |= {n: level * weights[n] for n in rest}
            break
        targets |= {n: 2 * sizes[n] for n in over}
    assert len(got) == len(rows) and all(0 <= r["taken"] <= 2 * r["size"] for r in got)
    assert sorted({round(r["target"], 6) for r in got}) == sorted({round(t, 6) for t in targets.values()})
    assert abs(sum(r["taken"] for r in got) - total) <= len(names)
    assert sorted(map(str, got)) == sorted(map(str, mixture.mixed_words(docs.repartition(7)).collect()))
    assert mixture.mix_documents(docs).columns == docs.columns
    assert mixture.mixed_words(nothing).count() == mixture.mix_documents(nothing).count() == 0


def test_mixed_documents_follow_the_schedule(spark, docs):
    taken = {r.doc_id: r for r in mixture.mixed_words(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()}
    times = Counter(r.doc_id for r in mixture.mix_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).collect())
    assert all(times[i] == -(-r.taken // r["size"]) for i, r in taken.items() if r["size"])
    assert all(times[i] <= 2 for i in taken)
    # Any stretch of the mix has nearly the weights 5, 2 and 1.
    even = spark.range(3_000).selectExpr("id as doc_id", "concat('s', id % 3) as source", "repeat('a ', 256) as text")
    order = [r.source for r in mixture.mix_documents(even).collect()]
    shares = {s: order.count(s) / len(order) for s in ("s0", "s1", "s2")}
    for start in range(0, len(order) - 200, 200):
        assert all(abs(order[start:start + 200].count(s) / 200 - share) < 0.05 for s, share in shares.items())


def test_packing_round_trip(docs, rows, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer, encode = Tokenizer.from_file(path), packing.word_encoder(path)
    odd = ["a  b", " a", "a ", "x\n y", "  z", "it's <|endoftext|> 12.5", "  　q", "tab\t tab", "😀 é ²"]
    for text in [r[1] or "" for r in rows] + odd:
        assert list(np.frombuffer(encode(text), "<u4")) == tokenizer.encode(text, add_special_tokens=False).ids
    pieces = packing.pack(packing.token_pieces(docs.where("doc_id is not null").dropDuplicates(["doc_id"]))).collect()
    found = {}
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(found.setdefault(r.doc_id, [])) and 0 < r.length <= 2048
        assert r.piece == 0 or r.length == 2048
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    for row in rows:
        if row[0] is not None:
            assert found[row[0]] == [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0]
    sequences = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 2048
    assert packing.packed_documents(nothing).count() == 0


def test_ordered_packing_takes_one_python_process_a_task(docs, capsys):
    packed = packing.packed_documents(docs, in_order=True)
    packed.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    pieces = packing.token_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    by_steps = packing.pack(pieces, in_order=True)
    assert packed.columns == by_steps.columns
    assert packed.collect() == by_steps.collect()


def test_open_sequences_are_limited():
    bins, order = packing.OpenSequences(100, 5), random.Random(1)
    fill = {}
    for _ in range(2_000):
        length = order.randint(1, 100)
        number, offset = bins.place(length)
        assert offset == fill.get(number, 0)
        fill[number] = offset + length
        assert bins.open <= 5
    assert max(fill.values()) <= 100 and sum(fill.values()) / len(fill) > 75


def test_shards(docs, rows, nothing):
    got = shards.shard_documents(docs, 4).collect()
    assert len(got) == len(rows)
    bytes_of = [sum(r.size for r in got if r.shard == s) for s in range(4)]
    longest = max(r.size for r in got)
    assert sum(bytes_of) == sum(len((r[1] or "").encode()) + 1 for r in rows)
    assert max(bytes_of) <= sum(bytes_of) / 4 + longest
    for s in range(4):
        slots = sorted(r.slot for r in got if r.shard == s)
        assert slots == list(range(len(slots)))
    assert shards.shard_documents(nothing).count() == 0


def test_copies_that_fit_share_a_shard(spark):
    order = random.Random(6)
    texts = [sentence(order, 20) for _ in range(2_000)]
    # One text holds more than a shard, the others about 80%, 40% and 10% of one.
    copies_of = {"large " * 20: 1_000, "most " * 24: 500, "half " * 24: 250, "tenth " * 20: 60}
    texts += [t for t, n in copies_of.items() for _ in range(n)]
    table = spark.createDataFrame(
        [(i, t, "en", f"s{i % 3}") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    got = shards.shard_documents(table.repartition(5), 6).collect()
    used = {t: {r.shard for r in got if texts[r.doc_id] == t} for t in copies_of}
    assert len(got) == len(texts) and [len(u) == 1 for u in used.values()] == [False, True, True, True]
    bytes_of = [sum(r.size for r in got if r.shard == s) for s in range(6)]
    assert max(bytes_of) < 1.02 * sum(bytes_of) / 6 and min(bytes_of) > 0.98 * sum(bytes_of) / 6


def test_documents_of_a_source_lie_together(spark):
    order = random.Random(7)
    made = [(i, sentence(order, 20), "en", f"source_{'abcd'[i % 4]}") for i in range(2_000)]
    got = shards.shard_documents(spark.createDataFrame(made, "doc_id long, text string, lang string, source string"), 4)
    pairs = Counter((r.shard, made[r.doc_id][3]) for r in got.collect())
    assert sum(n for _, n in pairs.most_common(4)) > 0.95 * len(made)


def test_languages(spark):
    sounds = {"aa": "ka lo mi", "bb": "zur pex vog"}
    order = random.Random(3)
    made = [(i, " ".join("".join(order.choices(sounds[lang].split(), k=3)) for _ in range(25)), lang)
            for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = languages.learn_languages(docs.where("doc_id < 60"))
    got = languages.identify_languages(docs.where("doc_id >= 60"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.95 and all(0 <= r.score <= 1 for r in got)
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], "doc_id long, text string")
    assert {r.lang_pred for r in languages.identify_languages(odd, model).collect()} == {"und"}
    assert [r.lang_pred for r in languages.identify_languages(docs.limit(1), {}).collect()] == ["und"]


def test_only_chosen_texts_are_cut_into_words(spark, monkeypatch):
    cut, different_words = spark.sparkContext.accumulator(0), languages.different_words

    @F.udf("string")
    def counted(text):
        cut.add(1)
        return text

    monkeypatch.setattr(languages, "different_words", lambda text: different_words(counted(text)))
    docs = spark.range(3_000).select(F.col("id").alias("doc_id"), F.lit("aa").alias("lang"), F.lit("ka lo").alias("text"))
    assert list(languages.learn_languages(docs)) == ["aa"]
    assert 0 < cut.value < 1_000


def test_languages_are_learned_from_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "One, two one", "aa"), (1, "One, two one", "aa"), (2, None, "aa"), (3, "12 !", "aa"), (4, "three", None),
         (5, "", "bb"), (None, "\u00e9t\u00e9", "")], "doc_id long, text string, lang string")
    summer = "\u00e9t\u00e9".encode()
    assert languages.learn_languages(docs) == {
        "": [summer * 13] * 3, "aa": [b"one two" * 10, b"one two" * 10, b"one two\none two" * 5]}
    assert languages.learn_languages(docs.limit(0)) == {}


def test_each_dictionary_is_used_for_all_texts_before_the_next():
    used = []

    class Compressor:
        def __init__(self, name, size):
            self.name, self.size = name, size

        def compress(self, part):
            used.append(self.name)
            return part[:self.size]

    texts = [b"abc", b"", b"abcde" * languages.PART_BYTES]
    sizes = languages.compressed_sizes(texts, [[Compressor("a", 1), Compressor("b", 2)], [Compressor("c", 4)]])
    assert sizes.tolist() == [[1.5, 3], [0, 0], [7.5, 20]]
    assert "".join(used) == "a" * 6 + "b" * 6 + "c" * 6
    assert languages.compressed_sizes([], [[Compressor("a", 1)]]).shape == (0, 1) and languages.compressed_sizes(texts, []).shape == (3, 0)


def test_toxicity():
    order = random.Random(8)
    # "grum" stands for an insult made up for the test, with endings that training never shows.
    made = [(sentence(order, 40), i % 3 == 0) for i in range(600)]
    texts = [(f"{t} grum{order.choice(WORDS)} {sentence(order, 9)}" if bad else t).encode() for t, bad in made]
    labels = [int(bad) for _, bad in made]
    model = toxicity.train(texts[:450], labels[:450], ["en"] * 450, steps=150)
    called = model.score(texts[450:]) >= toxicity.THRESHOLD
    assert np.mean(called == np.array(labels[450:], bool)) > 0.95
    assert np.isfinite(model.score([b"", b"x"])).all()
    assert (toxicity.train([b"a"], [0], [None]).score([b"b", b""]) < toxicity.THRESHOLD).all()
    assert len(toxicity.train([], [], []).score([b"b"])) == 1


def test_toxic_documents_are_dropped_whole(docs, rows, nothing):
    model = toxicity.train([b"good", b"bad"] * 50, [0, 1] * 50, ["en"] * 100, steps=5)
    left = toxicity.drop_toxic(docs, model)
    scores = model.score([(r[1] or "").encode() for r in rows])
    assert left.columns == docs.columns
    assert Counter(map(tuple, left.collect())) == Counter(r for r, s in zip(rows, scores, strict=True) if s < toxicity.THRESHOLD)
    assert toxicity.drop_toxic(nothing, model).count() == 0


def test_page_blocks():
    page = "<p>one<br>two <b>three<p>a &amp; b</p><script>x<y</script><!-- no --><div>l&#8212;r <a href='>'>link</a></div>cut &am"
    assert [b.text for b in pages.page_blocks(page)] == ["one two three", "a & b", "l—r link", "cut &am"]
    assert pages.page_blocks("") == [] and [b.text for b in pages.page_blocks("a <")] == ["a <"]


@pytest.mark.parametrize("page", [
    "<head><title>t</title><meta a=b><script>'<body>'</script><body><article>one</article>two",
    "<head><title>t</title><p>one</p>two", "<head><title>t</title>one<p>two", "<head><style>x</style></head>one<p>two",
    "<p>one</p><svg/><p>two</p>", "<p>one</p><svg class='a' /><p>two</p>", "<p>one<svg><path d=''><p>two",
    "<p>one</p><svg><text>t</text></svg>two", "<p>one<p>two<script>t<p>t"])
def test_hidden_elements_end(page):
    assert [b.text for b in pages.page_blocks(page)] == ["one", "two"]


@pytest.mark.parametrize("menu", [
    f"<ul>{'<li><a>x</a>' * 80}</ul>", f"<dl>{'<dt>x<dd>y' * 80}</dl>", f"<table>{'<tr><td>x<th>y' * 80}</table>",
    f"<table>{'<thead><tr><td>x<tbody><tr><td>y' * 40}</table>", f"<ul>{'<li>x<ul><li>y<li>z</ul>' * 40}</ul>",
    "<i>" * 80 + "x"])
def test_open_items_end_with_their_list(menu):
    found = pages.page_blocks(f"<nav>{menu}</nav><article><p>text</span></article>")
    wanted = pages.page_blocks("<article><p>text</p></article>")
    assert found[-1:] == wanted and found[-1].in_article and not any(b.in_article for b in found[:-1])
    assert len({b.around for b in found}) <= 5


@pytest.mark.parametrize("depth", [0, 9, 40])
def test_deep_blocks_know_all_names_around_them(depth):
    def block(name):
        return pages.page_blocks(f"{'<div>' * 5}<{name}>{'<div>' * depth}text")[0]

    assert block("article").in_article and not block("article><aside").in_article and not block("b").in_article
    rows = pages.describe([block(name) for name in ("article", "aside", "div class=comments", "div")])
    assert len({row.tobytes() for row in rows[:, :pages._PATHS]}) == 4


def test_stray_quotes_hide_no_text():
    def texts(page):
        return [b.text for b in pages.page_blocks(page)]

    page = '<p>one</p><a title="5" tall">two</a><p>three</p><a title="6" tall">four</a><p>five</p>'
    assert texts(page) == ["one", "two", "three", "four", "five"]
    assert texts('<a title="5" tall">two</a>') == ["two"]
    assert texts("""<!-->a<!--x-->b<a title="<b>x">c</a> <img alt=a="b>d<p x='>e""") == ["abc d", "e"]


@pytest.mark.parametrize("part", ['<div class="a', '<p>a</p x="', "<div x ", "<b = ", '<li><a "', "<svg><i>", "<td><tr><li>"])
def test_broken_pages_take_linear_time(part):
    def seconds(times):
        begin = time.process_time()
        pages.page_blocks(part * times + "'")
        return time.process_time() - begin

    assert seconds(80_000) < 40 * max(seconds(8_000), 0.01)


def test_page_texts(spark):
    order = random.Random(5)
    made = []
    for i in range(60):
        body = [sentence(order, 30) for _ in range(3)]
        page = (f"<nav><a>{sentence(order, 2)}</a></nav><article>{''.join(f'<p>{t}</p>' for t in body)}</article>"
                f"<div class='comments'><p>{sentence(order, 25)}</p></div><footer>{sentence(order, 4)}</footer>")
        made.append((i, page, "\n".join(body)))
    table = spark.createDataFrame([*made, (99, None, "")], "page_id long, html string, wanted string")
    model = pages.train_labeller([m[1] for m in made[:40]])
    got = pages.extract_text(table.where("page_id >= 40"), model).collect()
    assert all(r.text == r.wanted for r in got)


def test_neighbours(spark):
    order = np.random.default_rng(6)
    vectors = order.normal(size=(600, 16)).astype("float32")
    vectors[100:130] = vectors[7]
    made = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] + [1.0] * 15)]
    table = spark.createDataFrame(made + odd, "vec_id long, embedding array<float>")
    got = neighbours.nearest(table, table.where("vec_id % 20 = 0 or vec_id > 999")).collect()
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 600, 20):
        scores = np.round(units @ units[query], 12)
        scores[query] = -2
        best = np.lexsort((np.arange(600), -scores))[:5]
        own = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        hits += len({r.vec_id for r in own} & set(best.tolist()))
    assert hits >= 0.9 * 150 and {r.query_id for r in got} == set(range(0, 600, 20))
    assert [r.vec_id for r in sorted(got) if r.query_id == 100] == [7, 101, 102, 103, 104]
    assert neighbours.nearest(table.limit(0), table).count() == 0


def test_neighbours_within_a_file():
    order = np.random.default_rng(7)
    vectors = order.normal(size=(300, 16))
    vectors[50:60], ids = vectors[3], order.permutation(300)
    places = order.integers(0, neighbours.ORDER + 1, size=(300, 128)).astype(np.int8)
    wanted = [sum(abs(int(a) - int(b)) for a, b in zip(row, places[0], strict=True)) for row in places]
    assert neighbours.footrules(np.ascontiguousarray(places.T), places[0]).tolist() == wanted
    scores = neighbours.cosines(vectors[3], vectors)
    assert (neighbours.cosines(vectors[3], vectors, neighbours.squares(vectors)) == scores).all()
    for some in (scores, np.where(ids % 3 > 0, np.nan, scores), np.full(300, np.nan), scores[:4], scores[:0]):
        for k in (1, 5, 200):
            whole = np.lexsort((ids[:len(some)], -some))[:k]
            assert neighbours.best_of(some, ids[:len(some)], k).tolist() == whole.tolist()


def test_vectors_are_stored_once(spark, monkeypatch):
    kept, stored = [], neighbours.stored
    monkeypatch.setattr(neighbours, "stored", lambda *a: kept.append(stored(*a)) or kept[-1])
    made = np.random.default_rng(8).normal(size=(200, 8)).tolist()
    table = spark.createDataFrame(list(enumerate(made)), "vec_id long, embedding array<float>")
    assert neighbours.nearest(table, table.where("vec_id < 20")).count() == 100
    assert [rows.count() for rows in kept] == [200, 20]


def test_tool_calls(spark):
    # Tool calls made up for the test.
    calls = spark.createDataFrame([
        (1, "b", "add", '{"y": 2, "x": 1}', ["a"]), (1, "a", "add", '{"x": "1"}', []), (1, "c", "add", "no json", ["b", "a"]),
        (2, "p", "add", '{"x": 1, "y": 2, "z": 0}', ["q"]), (2, "q", "add", '{"x": 1, "y": 2}', ["p"]), (None, "a", "add", "{}", [])],
        "conv_id long, call_id string, name string, arguments string, uses array<string>")
    results = spark.createDataFrame([(1, "b", "3"), (9, "b", "lost")], "conv_id long, call_id string, content string")
    schemas = spark.createDataFrame([("add", "x", "BIGINT", True), ("add", "y", "BIGINT", True)],
                                    "tool string, field string, type string, required boolean")
    got = {(r.conv_id, r.call_id): r for r in tool_calls.link_tool_calls(calls, results, schemas).collect()}
    assert {k: r.step for k, r in got.items()} == {(1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (2, "p"): None, (2, "q"): None}
    assert got[1, "a"].problems == ["missing: y", "wrong type: x"] and got[1, "b"].problems == []
    assert got[1, "c"].problems == ["arguments are no object"] and got[2, "p"].problems == ["unknown: z"]
    assert got[1, "b"].message == '{"arguments":"{\\"x\\":1,\\"y\\":2}","id":"b","name":"add","result":"3"}'


def test_held_out_rule(spark):
    import zlib

    got = spark.range(50).select("id", toxicity.held_out(F.col("id")).alias("t"), languages.held_out(F.col("id")).alias("l"))
    assert all(r.t == (zlib.crc32(str(r.id).encode()) % 4 == 2) and r.l == (zlib.crc32(str(r.id).encode()) % 3 == 1)
               for r in got.collect())


def test_arguments_with_odd_names(spark):
    calls = spark.createDataFrame([("c", "1", "tool", '{"a\\"b": 2, "x]": 1, "n": null}', [])],
                                  "conv_id string, call_id string, name string, arguments string, uses array<string>")
    schemas = spark.createDataFrame([("tool", 'a"b', "BIGINT", True), ("tool", "x]", "STRING", True)],
                                    "tool string, field string, type string, required boolean")
    got = tool_calls.link_tool_calls(calls, spark.createDataFrame([], "conv_id string, call_id string, content string"), schemas)
    assert got.first().problems == ["unknown: n", "wrong type: x]"]


def test_ids_of_long_white_space_and_words():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    encode, whole = packing.word_encoder(path), Tokenizer.from_file(path)
    for text in ("a" + "\n" * 2_000_000 + "b", "x" * 200_000 + " y", "语" * 50_000):
        assert encode(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_a_finished_packing_task_keeps_no_words():
    def pack_words(count):
        # Made-up words, no two alike.
        texts = (" ".join(f"{order.getrandbits(60):x}" for _ in range(1_000)) for _ in range(count // 1_000))
        batches = (pa.RecordBatch.from_pydict({"doc_id": [i], "text": [text]}) for i, text in enumerate(texts))
        cut = packing._cutter(T.StructType([T.StructField("doc_id", T.LongType()), *packing.PIECES]), None, 2_048)
        assert sum(batch.num_rows for batch in cut(batches)) > count // 2_048

    order = random.Random(1)
    pack_words(1_000)
    before = sys.getallocatedblocks()
    pack_words(100_000)
    assert sys.getallocatedblocks() - before < 20_000
