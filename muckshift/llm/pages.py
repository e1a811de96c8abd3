"""Extract the main text of web pages with a recurrent network over their blocks.

A page is read as a sequence of text blocks. Each block is described by the
tags, classes and ids around it and by its words; a bidirectional LSTM in
numpy reads the whole sequence and decides for every block whether it belongs
to the article. It learns from pages that mark their article with a tag, and
from new pages put together from their texts in other layouts.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muckshift.llm.common import read_table
from muckshift.llm.words import WordTable

#: Pages that are learned from, at most about, none longer than so many bytes.
SAMPLE_PAGES, SAMPLE_BYTES = 300, 60_000

#: A comment, a tag with its name and attributes, or other markup. A quote holds text, ``>`` included, only right
#: after ``=`` and if it ends; no part is tried twice, so the time grows with the page's length.
_TAG = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?)*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""", re.S | re.X)
_ATTRIBUTE = re.compile(r"""(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = frozenset("script style noscript template svg iframe object textarea select".split())
#: Hidden elements whose content is text up to their end tag, whatever it looks like.
_RAW = frozenset("script style iframe textarea".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset("""address article aside blockquote body button center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li legend main menu nav ol option p pre section
    summary table tbody td tfoot th thead title tr ul""".split())
#: Start tags that end open elements of their table: which ones.
_CELLS = ("td", "th")
_ROWS = ("tr", *_CELLS)
_TABLE_PARTS = dict.fromkeys(_CELLS, _CELLS) | {"tr": _ROWS} | dict.fromkeys(
    ("thead", "tbody", "tfoot"), ("thead", "tbody", "tfoot", "caption", *_ROWS))
#: Start tags that end an open item of the same list.
_ITEMS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd")}

_PATHS, _CODES, _NUMBERS, _HIDDEN_UNITS = 512, 16, 5, 24
_CODE_TABLE = np.random.default_rng(11).normal(0, 1, (1024, _CODES))

_ARTICLE = frozenset({"article", "main", ".articlebody"})
_BESIDE = frozenset("""nav footer aside form header button .ad .ads .advert .comment .comments .sidebar .menu
    .cookie .notice .banner .newsletter .related .share""".split())


@dataclass(frozen=True)
class Block:
    """A block's text, a bit set for the names of all elements around it, and its characters in links.

    A name's bit is its place in the block's description; two more bits tell
    whether an article's name, or that of something beside one, is among them.
    """

    text: str
    around: int
    linked: int

    @property
    def in_article(self) -> bool:
        return self.around >> _PATHS == 1


@lru_cache(maxsize=100_000)
def _name_bits(name: str) -> int:
    return (1 << zlib.crc32(name.encode("utf-8", "replace")) % _PATHS
            | (name in _ARTICLE) << _PATHS | (name in _BESIDE) << _PATHS + 1)


def page_blocks(page: str) -> list[Block]:
    """The visible text blocks of a page, in order; inline tags and line breaks don't end a block.

    Works on any text: unclosed and misnested tags, and a page cut off within a tag.
    """
    found: list[Block] = []
    open_tags: list[tuple[str, int, int]] = []
    places: defaultdict[str, list[int]] = defaultdict(list)
    parts: list[str] = []
    links = at = linked = 0
    in_head = False
    endless: set[str] = set()

    def close_block() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(text, open_tags[-1][1] if open_tags else 0, min(linked, len(text))))
        parts, linked = [], 0

    def close_from(place: int) -> None:
        for name, _, _ in open_tags[place:]:
            places[name].pop()
        del open_tags[place:]

    def close_within(names: Sequence[str], limits: Sequence[str]) -> None:
        """Close the open ``names`` inside the innermost of the ``limits``."""
        limit = max((places[n][-1] for n in limits if places[n]), default=-1)
        inside = [places[n][-1] for n in names if places[n] and places[n][-1] > limit]
        if inside:
            close_from(min(inside))

    def holder() -> int:
        """Place of the innermost open block other than div, p and address, or -1."""
        return open_tags[-1][2] if open_tags else -1

    def after_hidden(name: str, start: int) -> int:
        """Where a hidden element ends; without an end tag, markup ends at the next block."""
        end = None if name in endless else re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(page, start)
        if end:
            return end.end()
        endless.add(name)
        if name not in _RAW:
            for tag in _TAG.finditer(page, start):
                if (tag[2] or "").lower() in _BLOCKS:
                    return tag.start()
        return len(page)

    while at < len(page):
        tag = _TAG.search(page, at)
        text = page[at:tag.start() if tag else len(page)]
        in_head = in_head and not text.strip()
        parts.append(text)
        linked += len(text) if links else 0
        if not tag:
            break
        at = tag.end()
        closing, name = tag[1], (tag[2] or "").lower()
        if not name:
            continue
        if name == "head":
            in_head = not closing
            continue
        if not closing and (name in _HIDDEN or in_head and name == "title"):
            if name != "svg" or not tag[3].endswith("/"):
                at = after_hidden(name, at)
            continue
        # A head may lack its end tag: it ends where something begins that can't stand in it.
        in_head = in_head and (name in _VOID or bool(closing)) and name not in ("body", "html")
        if in_head:
            continue
        if name == "br":
            parts.append(" ")
        if name in _BLOCKS:
            close_block()
        if name == "a":
            links = max(0, links + (-1 if closing else 1))
        if closing:
            # An inline end tag doesn't reach beyond the block it stands in.
            if places[name] and (name in _BLOCKS or places[name][-1] > holder()):
                close_from(places[name][-1])
        elif name not in _VOID:
            if name in _BLOCKS and places["p"]:
                close_within(("p",), ("table", "caption", "button", *_CELLS))
            if name in _TABLE_PARTS:
                close_within(_TABLE_PARTS[name], ("table",))
            elif name in _ITEMS and holder() >= 0 and open_tags[holder()][0] in _ITEMS[name]:
                close_from(holder())
            around = (open_tags[-1][1] if open_tags else 0) | _name_bits(name)
            for _, value in _ATTRIBUTE.findall(tag[3]):
                for word in re.findall(r"[a-z]+", value.lower()):
                    around |= _name_bits(f".{word}")
            own = name in _BLOCKS and name not in ("address", "div", "p")
            places[name].append(len(open_tags))
            open_tags.append((name, around, len(open_tags) if own else holder()))
    close_block()
    return found


def describe(blocks: Sequence[Block]) -> np.ndarray:
    """A row of numbers for each block: the names around it, its words, and its shape."""
    rows = np.zeros((len(blocks), _PATHS + _CODES + _NUMBERS), np.float32)
    if not blocks:
        return rows
    bits = b"".join((block.around & (1 << _PATHS) - 1).to_bytes(_PATHS // 8, "little") for block in blocks)
    rows[:, :_PATHS] = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little").reshape(len(blocks), _PATHS)
    table = WordTable([block.text.encode("utf-8", "replace") for block in blocks])
    counts = np.diff(table.bounds)
    codes = _CODE_TABLE[(table.hashes() % np.uint64(len(_CODE_TABLE))).astype(int)]
    sums = np.concatenate([np.zeros((1, _CODES)), np.cumsum(codes, axis=0)])
    codes = sums[table.bounds[1:]] - sums[table.bounds[:-1]]
    rows[:, _PATHS:_PATHS + _CODES] = codes / np.maximum(np.linalg.norm(codes, axis=1, keepdims=True), 1e-6)
    lengths = np.array([len(block.text) for block in blocks])
    rows[:, -5:] = np.stack([
        np.log1p(counts) / 4, [b.linked / len(b.text) for b in blocks], [b.text[-1] in ".!?\"'" for b in blocks],
        np.arange(len(blocks)) / len(blocks), lengths / lengths.sum()], axis=1)
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one output for each block."""

    def __init__(self, seed: int = 5) -> None:
        order, width = np.random.default_rng(seed), _PATHS + _CODES + _NUMBERS
        units = _HIDDEN_UNITS
        self.weights = {}
        for side in "fb":
            self.weights[f"x{side}"] = order.normal(0, 0.1, (width, 4 * units)).astype(np.float32)
            self.weights[f"h{side}"] = order.normal(0, units ** -0.5, (units, 4 * units)).astype(np.float32)
            self.weights[f"b{side}"] = np.repeat(np.array([0, 1, 0, 0], np.float32), units)
        self.weights["out"] = order.normal(0, 0.1, 2 * units).astype(np.float32)
        self.weights["base"] = np.zeros(1, np.float32)

    def _run(self, inputs: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """States of one direction for inputs of shape (steps, pages, 4 units), and what the way back needs."""
        units, pages = _HIDDEN_UNITS, inputs.shape[1]
        state = memory = np.zeros((pages, units), np.float32)
        states, kept = [], []
        for step in inputs:
            gates = step + state @ self.weights[f"h{side}"]
            take, keep, give = (_sigmoid(gates[:, i * units:(i + 1) * units]) for i in range(3))
            new = np.tanh(gates[:, 3 * units:])
            before, memory = memory, keep * memory + take * new
            kept.append((take, keep, give, new, before, memory, state))
            state = give * np.tanh(memory)
            states.append(state)
        return np.stack(states), kept

    def states(self, rows: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, dict]:
        """Both directions' states for padded pages; ``rows`` is (steps, pages, width)."""
        both, kept = [], {}
        for side in "fb":
            inputs = rows @ self.weights[f"x{side}"] + self.weights[f"b{side}"]
            inputs[~mask] = np.repeat(np.array([-30, 30, 0, 0], np.float32), _HIDDEN_UNITS)
            states, kept[side] = self._run(inputs if side == "f" else inputs[::-1], side)
            both.append(states if side == "f" else states[::-1])
        return np.concatenate(both, axis=2), kept

    def scores(self, pages: Sequence[np.ndarray]) -> list[np.ndarray]:
        """For each page the probability of each block to be part of the article."""
        found: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        while order:
            run = [order.pop()]
            while order and (len(run) + 1) * len(pages[run[0]]) <= 8_000:
                run.append(order.pop())
            rows, mask = _padded([pages[i] for i in run])
            output = _sigmoid(self.states(rows, mask)[0] @ self.weights["out"] + self.weights["base"])
            for k, i in enumerate(run):
                found[i] = output[:len(pages[i]), k]
        return found

    def train(self, pages: Sequence[np.ndarray], labels: Sequence[np.ndarray], steps: int = 300, seed: int = 3) -> None:
        """Fit the labels by back-propagation through the sequences, with Adam steps."""
        order = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            run = order.choice(len(pages), min(24, len(pages)), replace=False)
            rows, mask = _padded([pages[i] for i in run])
            # Without some of the names and words, the network learns to use the others.
            rows = rows * (order.random((1, *rows.shape[1:])) > 0.2)
            target = np.zeros(mask.shape, np.float32)
            for k, i in enumerate(run):
                target[:len(labels[i]), k] = labels[i]
            states, kept = self.states(rows, mask)
            error = (_sigmoid(states @ self.weights["out"] + self.weights["base"]) - target) * mask / mask.sum()
            slopes = {"out": np.einsum("tph,tp->h", states, error), "base": error.sum(keepdims=True)[0]}
            back = error[:, :, None] * self.weights["out"]
            for side, part in (("f", back[:, :, :_HIDDEN_UNITS]), ("b", back[::-1, :, _HIDDEN_UNITS:])):
                gates, slopes[f"h{side}"] = self._back(part, kept[side], side)
                gates = (gates if side == "f" else gates[::-1]) * mask[:, :, None]
                slopes[f"x{side}"] = np.tensordot(rows, gates, ((0, 1), (0, 1)))
                slopes[f"b{side}"] = gates.sum(axis=(0, 1))
            for name, slope in slopes.items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope ** 2
                self.weights[name] -= (0.01 * mean[name] / (1 - 0.9 ** step)
                                       / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)

    def _back(self, slopes: np.ndarray, kept: list, side: str) -> tuple[np.ndarray, np.ndarray]:
        weights = self.weights[f"h{side}"]
        of_weights, found = np.zeros_like(weights), [None] * len(kept)
        of_state = of_memory = 0.0
        for t in range(len(kept) - 1, -1, -1):
            take, keep, give, new, before, memory, state = kept[t]
            of_state = slopes[t] + of_state
            bent = np.tanh(memory)
            of_memory = of_memory + of_state * give * (1 - bent ** 2)
            gates = np.concatenate([of_memory * new * take * (1 - take), of_memory * before * keep * (1 - keep),
                                    of_state * bent * give * (1 - give), of_memory * take * (1 - new ** 2)], axis=1)
            of_weights += state.T @ gates
            of_state, of_memory = gates @ weights.T, of_memory * keep
            found[t] = gates
        return np.stack(found), of_weights


def _padded(pages: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    rows = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
    mask = np.zeros(rows.shape[:2], bool)
    for k, page in enumerate(pages):
        rows[:len(page), k], mask[:len(page), k] = page, True
    return rows, mask


_MAIN_LAYOUTS = ("article", "main", 'div class="content"', 'div class="post-content"', 'div class="entry"',
                 'div id="story"', 'section class="article-body"', 'div class="text"', "div")
_TOP_LAYOUTS = ("nav", "header", 'div class="header"', 'ul class="menu"', 'div class="topbar"', 'div class="cookie-notice"',
                'div class="ad"', 'div class="banner"', 'div role="dialog" class="consent"', 'div class="notice"',
                'div class="breadcrumbs"')
_INNER_LAYOUTS = ("aside", 'div class="ad"', 'div class="advertisement"', 'form class="newsletter"', 'div class="share"',
                  'div class="related"', 'div class="promo"')
_END_LAYOUTS = ("footer", "aside", 'div class="sidebar"', 'section class="comments"', 'div id="comments"',
                'div class="comment-list"', 'ol class="comments"', 'form action="/s"', 'div class="footer"',
                'div class="related"', 'div class="widget"', 'div class="ad"')


def _invented_page(order: np.random.Generator, texts: list[str], short: list[str]) -> tuple[str, list[int]]:
    """A page in a random layout, put together from blocks of real pages, and its blocks' labels."""
    parts, labels = ["<html><body>"], []

    def add(layout: str, count: int, own: list[str], label: int) -> None:
        tag, inner = layout.split()[0], order.choice(["p", "div", "li", "p"] if not label else ["p", "p", "p", "div"])
        parts.append(f"<{layout}>")
        for i in range(count):
            if label and i and order.random() < 0.08:
                add(str(order.choice(_INNER_LAYOUTS)), int(order.integers(1, 3)), short if order.random() < 0.5 else texts, 0)
            text = html.escape(str(own[order.integers(len(own))]))
            link = not label and order.random() < 0.4
            name = "h1" if label and not i and order.random() < 0.7 else inner
            parts.append(f"<{name}>{'<a href=#>' if link else ''}{text}{'</a>' if link else ''}</{name}>")
            labels.append(label)
        parts.append(f"</{tag}>")

    for layout in order.choice(_TOP_LAYOUTS, order.integers(1, 4), replace=False):
        add(str(layout), int(order.integers(1, 7)), short, 0)
    add(str(order.choice(_MAIN_LAYOUTS)), int(order.integers(1, 12)), texts, 1)
    for layout in order.choice(_END_LAYOUTS, order.integers(1, 4), replace=False):
        add(str(layout), int(order.integers(1, 6)), texts if "comment" in layout or order.random() < 0.3 else short, 0)
    return "".join(parts), labels


def train_labeller(pages: Sequence[str], invented: int = 300, seed: int = 9) -> BlockLabeller:
    """A labeller from sample pages; those without a tagged article lend only their texts."""
    order = np.random.default_rng(seed)
    rows, labels, texts, short = [], [], [], []
    for page in pages:
        blocks = page_blocks(page)
        inside = [b.in_article for b in blocks]
        for block, article in zip(blocks, inside, strict=True):
            (texts if article or len(block.text) > 80 else short).append(block.text)
        if any(inside):
            rows.append(describe(blocks))
            labels.append(np.array(inside, np.float32))
    texts, short = texts or ["A text."], short or ["Menu"]
    for _ in range(invented):
        page, wanted = _invented_page(order, texts, short)
        blocks = page_blocks(page)
        if len(blocks) == len(wanted):
            rows.append(describe(blocks))
            labels.append(np.array(wanted, np.float32))
    model = BlockLabeller()
    model.train(rows, labels)
    return model


def sample_pages(pages: DataFrame, html_col: Column, most: int = SAMPLE_PAGES) -> list[str]:
    """About ``most`` different pages, chosen by a hash of their content."""
    known = pages.select(html_col.alias("html")).where(F.octet_length("html") <= SAMPLE_BYTES)
    count = known.count()
    place = F.pmod(F.xxhash64("html"), F.lit(1 << 30)) / float(1 << 30)
    rows = known.where(place <= most / max(count, 1)).distinct().orderBy("html").limit(2 * most).collect()
    return [row["html"] for row in rows]


def extract_text(pages: DataFrame, model: BlockLabeller, html_col: str = "html") -> DataFrame:
    """Add ``text``: the blocks of each page's article, one to a line; empty where there is none or the page is NULL."""
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found: list[str] = []
            for start in range(0, len(batch), 200):
                blocks = [page_blocks(page or "") for page in batch[start:start + 200]]
                scores = model.scores([describe(b) for b in blocks])
                found += ["\n".join(b.text for b, s in zip(own, score, strict=True) if s >= 0.5)
                          for own, score in zip(blocks, scores, strict=True)]
            yield pd.Series(found, dtype=object)

    return pages.withColumn("text", extract(F.col(html_col)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages")
    model = train_labeller(sample_pages(pages, F.col("html")))
    return extract_text(pages.select("page_id", "url", "html"), model).select(
        "page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
