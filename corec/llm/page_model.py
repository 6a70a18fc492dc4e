"""A recurrent network that tells a page's main text from everything around it.

Each block becomes a vector of the elements around it and of its hashed words. A
bidirectional LSTM reads the blocks of a whole page in both directions, so every decision
uses the document before and after the block. It is written in numpy and trained on
generated pages, whose layouts vary while their words are random.
"""

from __future__ import annotations

import math
import random
import re
from functools import lru_cache
from zlib import crc32

import numpy as np

from corec.llm.page_blocks import Block, blocks

PATH_SIZE, WORD_SIZE, HIDDEN = 256, 32, 16
FEATURES = PATH_SIZE + WORD_SIZE + 6


@lru_cache(maxsize=20_000)
def path_places(path: tuple[str, ...]) -> np.ndarray:
    """Where the vector of a path is one: for each word of its elements, and for the innermost element."""
    words = {w for element in path for w in element.split()} | {f"in {path[-1].split()[0]}" if path else "in"}
    return np.unique([crc32(w.encode()) % PATH_SIZE for w in words])


def vectors(page: list[Block]) -> np.ndarray:
    """One row of features for each block of a page."""
    rows = np.zeros((len(page), FEATURES), dtype=np.float32)
    for row, block in zip(rows, page, strict=True):
        row[path_places(block.path)] = 1
        words = block.text.lower().encode().split()
        hashed = np.fromiter(map(crc32, words), np.int64, len(words)) % WORD_SIZE
        row[PATH_SIZE:PATH_SIZE + WORD_SIZE] = np.bincount(hashed, minlength=WORD_SIZE) / len(words)
        length = len(block.text)
        row[-6:] = (math.log(length) / 5, math.log(len(words)) / 5, min(1, block.linked / length), block.text[-1] in ".!?\"'",
                    block.text[0].isupper(), sum(map(block.text.count, "|©»›#")) > 0)
    return rows


# ---- the network ---------------------------------------------------------------------

def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class _Reader:
    """An LSTM that reads a batch of sequences, laid out as (step, sequence, feature)."""

    def __init__(self, rng: np.random.Generator):
        self.inputs = rng.normal(0, 0.1, (FEATURES, 4 * HIDDEN)).astype(np.float32)
        self.state = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)).astype(np.float32)
        self.bias = np.zeros(4 * HIDDEN, dtype=np.float32)
        self.bias[HIDDEN:2 * HIDDEN] = 1
        self.weights = [self.inputs, self.state, self.bias]

    def start(self, batch: int) -> tuple[np.ndarray, np.ndarray]:
        """What the reader remembers before the first step."""
        return np.zeros((batch, HIDDEN), dtype=np.float32), np.zeros((batch, HIDDEN), dtype=np.float32)

    def read(self, x: np.ndarray, remember: list | None = None) -> np.ndarray:
        return self.read_on(x, self.start(x.shape[1]), remember)[0]

    def read_on(self, x: np.ndarray, memory: tuple[np.ndarray, np.ndarray], remember: list | None = None) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """The output of each step, and what is remembered after the last one."""
        steps, batch, _ = x.shape
        given = x @ self.inputs + self.bias
        h, c = memory
        out = np.empty((steps, batch, HIDDEN), dtype=np.float32)
        for t in range(steps):
            z = given[t] + h @ self.state
            gates, new = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
            before, h_before = c, h
            c = gates[:, HIDDEN:2 * HIDDEN] * c + gates[:, :HIDDEN] * new
            shown = np.tanh(c)
            h = out[t] = gates[:, 2 * HIDDEN:] * shown
            if remember is not None:
                remember.append((gates, new, before, h_before, shown))
        return out, (h, c)

    def gradients(self, x: np.ndarray, remembered: list, d_out: np.ndarray) -> list[np.ndarray]:
        """Gradients of the three weights, given those of the output of each step."""
        d_given = np.empty((*x.shape[:2], 4 * HIDDEN), dtype=np.float32)
        d_state = np.zeros_like(self.state)
        d_h = d_c = np.zeros(d_out.shape[1:], dtype=np.float32)
        for t in range(len(x) - 1, -1, -1):
            gates, new, before, h_before, shown = remembered[t]
            enter, keep, show = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
            d_h = d_h + d_out[t]
            d_c = d_c + d_h * show * (1 - shown ** 2)
            d_gates = np.concatenate((d_c * new, d_c * before, d_h * shown), axis=1) * gates * (1 - gates)
            d_given[t] = np.concatenate((d_gates, d_c * enter * (1 - new ** 2)), axis=1)
            d_state += h_before.T @ d_given[t]
            d_h, d_c = d_given[t] @ self.state.T, d_c * keep
        flat = d_given.reshape(-1, 4 * HIDDEN)
        return [x.reshape(-1, FEATURES).T @ flat, d_state, flat.sum(axis=0)]


def _padded(pages: list[np.ndarray]) -> np.ndarray:
    """Pages as one array (step, page, feature), with zeros after their ends."""
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), dtype=np.float32)
    for i, page in enumerate(pages):
        x[:len(page), i] = page
    return x


class BlockLabeller:
    """Gives each block of a page its chance to be main text."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.onward, self.back = _Reader(rng), _Reader(rng)
        self.last = rng.normal(0, 0.3, 2 * HIDDEN + 1).astype(np.float32)
        self.weights = [*self.onward.weights, *self.back.weights, self.last]

    def _states(self, pages: list[np.ndarray], remember: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        x, reverse = _padded(pages), _padded([p[::-1] for p in pages])
        return x, reverse, self.onward.read(x, remember[0]), self.back.read(reverse, remember[1])

    def score(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        _, _, ahead, behind = self._states(pages)
        return [_sigmoid(ahead[:len(p), i] @ self.last[:HIDDEN] + behind[:len(p), i][::-1] @ self.last[HIDDEN:-1] + self.last[-1])
                for i, p in enumerate(pages)]

    def score_long(self, page: list[Block], at_once: int) -> np.ndarray:
        """The scores of one page, read in stretches of ``at_once`` blocks, so that only one stretch is held as vectors."""
        total = np.full(len(page), self.last[-1])
        starts = range(0, len(page), at_once)
        for reader, step, weights, order in ((self.onward, 1, self.last[:HIDDEN], starts), (self.back, -1, self.last[HIDDEN:-1], reversed(starts))):
            memory = reader.start(1)
            for start in order:
                out, memory = reader.read_on(vectors(page[start:start + at_once])[::step, None], memory)
                total[start:start + at_once] += (out[:, 0] @ weights)[::step]
        return _sigmoid(total)

    def learn(self, pages: list[np.ndarray], truth: list[np.ndarray]) -> list[np.ndarray]:
        """Gradients of all weights for the log loss, averaged over the blocks."""
        remember: tuple[list, list] = ([], [])
        x, reverse, ahead, behind = self._states(pages, remember)
        d_ahead, d_behind, d_last = np.zeros_like(ahead), np.zeros_like(behind), np.zeros_like(self.last)
        total = sum(map(len, pages))
        for i, (page, true) in enumerate(zip(pages, truth, strict=True)):
            n = len(page)
            states = np.concatenate((ahead[:n, i], behind[:n, i][::-1], np.ones((n, 1), dtype=np.float32)), axis=1)
            d = (_sigmoid(states @ self.last) - true) / total
            d_last += d @ states
            d_ahead[:n, i] = d[:, None] * self.last[:HIDDEN]
            d_behind[:n, i] = (d[:, None] * self.last[HIDDEN:-1])[::-1]
        return [*self.onward.gradients(x, remember[0], d_ahead), *self.back.gradients(reverse, remember[1], d_behind), d_last]

    def fit(self, pages: list[np.ndarray], truth: list[np.ndarray], rounds: int, batch: int = 32, rate: float = 0.01, seed: int = 0) -> BlockLabeller:
        rng = np.random.default_rng(seed)
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        step, by_length = 0, np.argsort([len(p) for p in pages], kind="stable")
        groups = [by_length[i:i + batch] for i in range(0, len(pages), batch)]
        for _ in range(rounds):
            for g in rng.permutation(len(groups)):
                step += 1
                found = self.learn([pages[i] for i in groups[g]], [truth[i] for i in groups[g]])
                for w, d, m, v in zip(self.weights, found, first, second, strict=True):
                    m += 0.1 * (d - m)
                    v += 0.01 * (d * d - v)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
        return self


# ---- generated pages -----------------------------------------------------------------

# Marks of the private use area tell main text from the rest; they are removed before the network sees a page.
MAIN, OTHER = "\ue000", "\ue001"


class PageMaker:
    """Makes pages of random words in varied layouts. All their content is invented."""

    def __init__(self, seed: int):
        self.rng = random.Random(seed)
        self.syllables = ["".join(self.rng.choices("bcdfglmnprstvz", k=self.rng.randint(0, 2))) + self.rng.choice(("a", "e", "i", "o", "u", "é", "ö", "ä"))
                          for _ in range(90)]

    def words(self, low: int, high: int) -> str:
        found = ["".join(self.rng.choices(self.syllables, k=self.rng.randint(1, 4))) for _ in range(self.rng.randint(low, high))]
        if self.rng.random() < 0.1:
            found = [w + self.rng.choice(("***", "###", "!!", " |", "%%%")) for w in found]
        return " ".join(found)

    def sentence(self, low: int, high: int, end: str = ".") -> str:
        return self.words(low, high).capitalize() + (end if self.rng.random() < 0.9 else "")

    def wrap(self, tag: str, naming: tuple[str, ...], inside: str) -> str:
        name = self.rng.choice(naming)
        key = self.rng.choice(("class", "class", "id"))
        return f'<{tag} {key}="{name}">{inside}</{tag}>' if name else f"<{tag}>{inside}</{tag}>"

    def links(self, low: int, high: int) -> str:
        items = [f'<a href="/{i}">{OTHER}{self.words(1, 4)}</a>' for i in range(self.rng.randint(low, high))]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if self.rng.random() < 0.7 else "".join(f"<div>{i}</div>" for i in items)

    def around(self) -> str:
        """One piece of a page that is not its main text."""
        r, text = self.rng, lambda a, b: OTHER + self.sentence(a, b)
        kind = r.randrange(11)
        if kind == 0:
            return self.wrap(r.choice(("nav", "nav", "div", "ul")), ("", "menu", "main-menu", "navbar", "nav", "navigation", "breadcrumb", "topnav"), self.links(3, 9))
        if kind == 1:
            return self.wrap(r.choice(("header", "header", "div")), ("header", "site-header", "masthead", "banner", "top", "logo"),
                             f"<{(h := r.choice(('h1', 'h2', 'p', 'div')))}>{text(1, 5)}</{h}>" + (self.links(2, 5) if r.random() < 0.5 else f"<p>{text(3, 9)}</p>"))
        if kind == 2:
            return self.wrap(r.choice(("div", "div", "aside", "section")), ("ad", "ads", "advert", "advertisement", "sponsored", "promo", "ad-banner", "adsbox"), text(3, 30))
        if kind == 3:
            return self.wrap(r.choice(("aside", "aside", "div")), ("sidebar", "widget", "side", "related", "recommended", "aside", "popular", "sidebar-right"),
                             f"<h3>{text(1, 4)}</h3>" + (self.links(3, 8) if r.random() < 0.6 else f"<p>{text(8, 50)}</p>" * r.randint(1, 3)))
        if kind == 4:
            return self.wrap(r.choice(("div", "section", "dialog", "p")), ("cookie", "notice", "cookie-notice", "consent", "gdpr", "alert", "popup", "modal", "cookie-banner", "warning"), text(6, 35))
        if kind == 5:
            return f'<form action="/s">{OTHER}<label>{self.words(1, 4)}</label><input name="q"><p>{text(2, 14)}</p></form>'
        if kind in (6, 7):
            one = lambda: self.wrap(r.choice(("div", "li", "article", "p")), ("comment", "reply", "comment-body", "user-comment"),
                                    (f"<b>{OTHER}{self.words(1, 2)}</b>" if r.random() < 0.5 else "") + f"<p>{text(2, 70)}</p>" * r.randint(1, 2))
            return self.wrap(r.choice(("section", "div", "ol", "ul")), ("comments", "comment-list", "discussion", "responses", "comments-area", "disqus", "reader-comments"),
                             (f"<h2>{text(1, 3)}</h2>" if r.random() < 0.6 else "") + "".join(one() for _ in range(r.randint(1, 6))))
        if kind == 8:
            return self.wrap("div", ("share", "social", "share-buttons", "tags", "meta", "byline", "pagination", "newsletter", "subscribe"), self.links(2, 5) if r.random() < 0.6 else text(2, 16))
        return self.footer()

    def footer(self) -> str:
        r = self.rng
        start = r.choice(("&copy; ", "&copy; 20" + str(r.randint(10, 29)) + " ", "", "Copyright "))
        return self.wrap(r.choice(("footer", "footer", "footer", "div")), ("footer", "footer", "site-footer", "bottom", "legal", "copyright"),
                         f"{OTHER}{start}{self.words(1, 4)} &middot; {self.sentence(2, 20)}").replace(' class="footer"', r.choice(("", ' class="footer"')))

    def paragraph(self) -> str:
        r = self.rng
        text = MAIN + "".join(self.sentence(1, r.choice((3, 12, 40))) + " " for _ in range(r.choice((1, 1, 2, 4, 9))))
        return r.choice((
            f"<p>{text}</p>", f"<p>{text}</p>", f"<p>{text}</p>", f"<p>{text}", f"<p><b>{text}<br>", f"<div>{text}</div>", f"<blockquote><p>{text}</p></blockquote>",
            f"<h2>{MAIN}{self.words(1, 8)}</h2><p>{text}</p>", f"<p>{text} <a href='/x'>{self.words(1, 6)}</a> {self.words(1, 9)}</p>",
            "<ul>" + "".join(f"<li>{MAIN}{self.sentence(1, 14)}</li>" for _ in range(r.randint(2, 6))) + "</ul>",
            "<table>" + "".join(f"<tr><td>{MAIN}{self.words(1, 3)}</td><td>{MAIN}{self.words(1, 3)}</td></tr>" for _ in range(r.randint(1, 4))) + "</table>",
            f"<pre>{text}</pre>", f"<figure><img src='x'><figcaption>{MAIN}{self.sentence(2, 9)}</figcaption></figure>"))

    def page(self) -> str:
        r = self.rng
        pieces = [self.paragraph() for _ in range(r.choice((1, 2, 4, 8, 16, 30)))]
        if r.random() < 0.9:
            heading = r.choice(("h1", "h1", "h1", "h2"))
            title = f"<{heading}>{MAIN}{self.sentence(1, 14)}</{heading}>"
            pieces.insert(0, f"<header>{title}</header>" if r.random() < 0.1 else title)
        for _ in range(r.choice((0, 0, 0, 1, 2))):  # adverts and the like also stand between paragraphs
            pieces.insert(r.randint(1, len(pieces)), self.around())
        tag = r.choice(("article", "article", "article", "main", "div", "div", "section"))
        names = ("", "", "post", "entry", "article", "story") if tag in ("article", "main") else (
            "content", "post", "entry-content", "article-body", "main", "main-content", "story", "post-body", "text", "page-content")
        main = self.wrap(tag, names, "".join(pieces))
        for _ in range(r.choice((0, 0, 1))):
            main = self.wrap("div", ("wrapper", "container", "row", "page", "column", "site"), main)
        before, after = ("".join(self.around() for _ in range(r.randint(0, 4))) for _ in range(2))
        return f"<html><head><title>{self.words(1, 5)}</title></head><body>{before}{main}{after}{self.footer() if r.random() < 0.8 else ''}</body></html>"


def examples(count: int, seed: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Features and truth of the blocks of ``count`` generated pages."""
    maker, pages, truth = PageMaker(seed), [], []
    while len(pages) < count:
        found = blocks(maker.page())
        true = np.array([MAIN in b.text for b in found], dtype=np.float32)
        clean = [Block(b.path, re.sub(f"[{MAIN}{OTHER}]", "", b.text).strip() or "-", b.linked) for b in found]
        pages.append(vectors(clean))
        truth.append(true)
    return pages, truth


@lru_cache(maxsize=1)
def trained_labeller(pages: int = 1200, rounds: int = 8) -> BlockLabeller:
    """The network after training on ``pages`` generated pages; the same on every run."""
    return BlockLabeller().fit(*examples(pages, seed=1), rounds=rounds)
