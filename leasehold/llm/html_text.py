"""Main text of web pages by a recurrent block labeller.

A page is the sequence of its blocks: the text between the borders of block
elements, with the path of elements around it. A bidirectional LSTM reads the
whole sequence, each block as hashed path words, hashed text words and a few
measures, and labels every block as article or not, so that a block is judged
by what surrounds it.

The labeller is trained on pages laid out by :data:`ARTICLES` and
:data:`SURROUNDINGS` and filled with texts from the given pages. The layouts
teach it what menus, notices or comments look like in many spellings; the
words of a path are hashed one by one, so unseen combinations still speak.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from leasehold.llm.rows import packed, unpacked
from leasehold.llm.words import Texts

PATH_BITS = 8
WORD_BITS = 5
MEASURES = 5
INPUTS = (1 << PATH_BITS) + (1 << WORD_BITS) + MEASURES
HIDDEN = 16

#: Elements that hold no text of the page. With the title, these are all that a head can hold.
SILENT = "script|style|noscript|template|svg|iframe|object|select|textarea"
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line; all others begin and end a block.
INLINE = frozenset("a abbr b bdi bdo br big cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements that end an open element of the same kind instead of nesting in it.
SIBLINGS = frozenset("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())

#: A comment, a self-closed drawing, a title (without its end tag, up to the next tag), a silent element, or a tag.
TOKEN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|svg(?=[\s/])(?:"[^"]*"|'[^']*'|[^>"'])*+(?<=/)>"""
    r"|title(?=[\s/>])[^>]*+>(?:[^<]*+(?:<(?!/?title[\s/>])[^<]*+)*+</title\s*+>|[^<]*+)"
    rf"|(?P<silent>{SILENT})(?=[\s/>])[^>]*+>.*?(?:</(?P=silent)\s*+>|\Z)|[!?][^>]*+(?:>|\Z)"
    r"""|(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<more>(?:"[^"]*"|'[^']*'|[^>"'])*+)(?:>|\Z))""", re.S | re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

#: Paths of article text: elements, each with the words of its class, id and role.
ARTICLES = ("article", "article", "article", "main", "main article", "div.content", "div.post", "div.entry.content",
            "div.article.body", "section.story", "div.main", "div.text", "body", "div.page article")
#: Paths of everything else on a page.
SURROUNDINGS = (
    "nav ul li", "nav", "nav ul li", "header", "header nav ul li", "div.header", "div.top.bar", "div.menu ul li",
    "div.navigation ul li", "div.breadcrumb", "footer", "footer", "footer p", "div.footer", "div.copyright", "aside",
    "aside p", "aside ul li", "div.sidebar", "div.side.widget ul li", "div.ad", "div.ad", "div.ads", "div.advert",
    "div.advertisement p", "div.sponsored", "div.banner", "div.promo", "div.cookie.notice", "div.cookie.banner p",
    "div.notice", "div.consent", "div.popup", "div.modal", "div.alert", "form", "form p", "div.newsletter form",
    "div.subscribe", "div.signup", "div.login form", "div.search form", "section.comments", "div.comments div.comment",
    "div.comment p", "ul.comments li", "ol.comment.list li", "div.replies", "section.comments article.comment p",
    "div.related ul li", "div.recommended", "div.share", "div.social", "div.tags", "div.pagination")


@dataclass
class Block:
    path: tuple[str, ...]
    text: str = ""
    linked: int = 0
    parts: list[str] = field(default_factory=list)


@lru_cache(10_000)
def _path_words(tag: str, more: str) -> tuple[str, ...]:
    """An element as the words of its name, class, id and role."""
    named = " ".join(m.strip("\"'") for m in NAMED.findall(more)) if more else ""
    return (tag, *re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower()))


def blocks(page: str) -> list[Block]:
    """The blocks of a page in order, white space tidied and character references decoded.

    A head is not an element of any path: its end tag may be left out, and
    whatever has text of its own already belongs to the body.
    """
    out: list[Block] = []
    open_: list[tuple[str, tuple[str, ...]]] = []
    now, at = Block(()), 0

    def add(text: str) -> None:
        nonlocal now
        if not now.parts:
            now = Block(tuple(w for _, words in open_ for w in words))
        now.parts.append(text)
        if any(t == "a" for t, _ in open_):
            now.linked += len(text)

    def close() -> None:
        nonlocal now
        if not now.parts:
            return
        now.text = " ".join(html.unescape("".join(now.parts)).split())
        if now.text:
            out.append(now)
        now = Block(())

    for m in TOKEN.finditer(page):
        if m.start() > at:
            add(page[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br" and now.parts:
            now.parts.append(" ")
        if tag not in INLINE:
            close()
        if tag == "head":
            continue
        names = [t for t, _ in open_]
        if m["end"]:
            if tag in names:
                del open_[len(names) - 1 - names[::-1].index(tag):]
        elif tag not in VOID and not m["more"].endswith("/"):
            if tag in SIBLINGS or tag not in INLINE:
                ends = tag if tag in SIBLINGS and tag != "p" else "p"
                fence = max((i for i, t in enumerate(names) if t in ("ul", "ol", "table", "div", "section", "article")),
                            default=-1)
                if ends in names[fence + 1:]:
                    del open_[fence + 1 + names[fence + 1:].index(ends):]
            open_.append((tag, _path_words(tag, m["more"])))
    if at < len(page):
        add(page[at:])
    close()
    return out


def _spot(word: str, bits: int) -> int:
    """A fixed place for a word among 2**bits."""
    h = 0
    for c in word.encode():
        h = (h * 31 + c) * 0x9E3779B1 % (1 << 32)
    return h >> 32 - bits


class Reader:
    """Turns the blocks of pages into input vectors; remembers paths already hashed."""

    def __init__(self) -> None:
        self.paths: dict[tuple[str, ...], np.ndarray] = {}

    def path(self, words: tuple[str, ...]) -> np.ndarray:
        if words not in self.paths:
            if len(self.paths) > 50_000:
                self.paths.clear()
            vector = np.zeros(1 << PATH_BITS, np.float32)
            vector[[_spot(w, PATH_BITS) for w in words]] = 1
            self.paths[words] = vector
        return self.paths[words]

    def vectors(self, pages: Sequence[Sequence[Block]]) -> np.ndarray:
        """One row per block, all pages one after the other."""
        every = [b for page in pages for b in page]
        out = np.zeros((len(every), INPUTS), np.float32)
        if not every:
            return out
        n = 1 << PATH_BITS
        out[:, :n] = [self.path(b.path) for b in every]
        t = Texts([b.text.encode() for b in every])
        spots = t.text * (1 << WORD_BITS) + (t.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
        words = np.maximum(1, np.diff(t.first))[:, None]
        out[:, n:n + (1 << WORD_BITS)] = np.bincount(
            spots, minlength=len(every) << WORD_BITS).reshape(len(every), -1) / words
        length = np.array([len(b.text) for b in every])
        out[:, -5] = np.log1p(length) / 8
        out[:, -4] = [min(1, b.linked / max(1, len(b.text))) for b in every]
        out[:, -3] = np.concatenate([np.linspace(0, 1, len(p)) for p in pages])
        out[:, -2] = words[:, 0] == 1
        out[:, -1] = [b.text[-1] in ".!?" for b in every]
        return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Labeller:
    """A bidirectional LSTM: for either direction one matrix for inputs and one for the state."""

    weights: dict[str, np.ndarray]

    def _run(self, x: np.ndarray, there: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States (steps, pages, HIDDEN) and what the gradients need. Missing steps keep the state."""
        w, u, b = (self.weights[f"{way}_{k}"] for k in ("in", "state", "bias"))
        h = c = np.zeros((x.shape[1], HIDDEN), x.dtype)
        ready, out, kept = x @ w + b, np.zeros((*x.shape[:2], HIDDEN), x.dtype), []
        for t in range(len(x)) if way == "on" else range(len(x) - 1, -1, -1):
            gates = ready[t] + h @ u
            i, f, o = (_sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
            g, on = np.tanh(gates[:, 3 * HIDDEN:]), there[t][:, None]
            c_new = f * c + i * g
            tanh_c = np.tanh(c_new)
            kept.append((t, h, c, i, f, o, g, tanh_c))
            h, c = np.where(on, o * tanh_c, h), np.where(on, c_new, c)
            out[t] = h
        return out, kept

    def scores(self, x: np.ndarray, there: np.ndarray) -> np.ndarray:
        """The probability that each block is article text; ``x`` is (steps, pages, inputs)."""
        both = np.concatenate([self._run(x, there, way)[0] for way in ("on", "back")], axis=2)
        return _sigmoid(both @ self.weights["label"] + self.weights["label_bias"])

    def gradients(self, x: np.ndarray, there: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over the blocks, through all steps."""
        runs = {way: self._run(x, there, way) for way in ("on", "back")}
        both = np.concatenate([runs[w][0] for w in ("on", "back")], axis=2)
        d = (_sigmoid(both @ self.weights["label"] + self.weights["label_bias"]) - labels) * there / there.sum()
        out = {"label": np.einsum("tph,tp->h", both, d), "label_bias": d.sum()}
        for n, way in enumerate(("on", "back")):
            u = self.weights[f"{way}_state"]
            above = d[:, :, None] * self.weights["label"][n * HIDDEN:(n + 1) * HIDDEN]
            dh = dc = np.zeros((x.shape[1], HIDDEN))
            d_gates, du = np.zeros((*x.shape[:2], 4 * HIDDEN)), np.zeros_like(u)
            for t, h, c, i, f, o, g, tanh_c in reversed(runs[way][1]):
                on, dh = there[t][:, None], dh + above[t]
                here = np.where(on, dh, 0)
                cell = np.where(on, dc, 0) + here * o * (1 - tanh_c ** 2)
                gates = np.concatenate([cell * g * i * (1 - i), cell * c * f * (1 - f), here * tanh_c * o * (1 - o),
                                        cell * i * (1 - g ** 2)], axis=1)
                d_gates[t], du = gates, du + h.T @ gates
                dh, dc = np.where(on, gates @ u.T, dh), np.where(on, cell * f, dc)
            out |= {f"{way}_state": du, f"{way}_bias": d_gates.sum((0, 1)),
                    f"{way}_in": np.einsum("tpx,tpg->xg", x, d_gates, optimize=True)}
        return out


def _padded(x: np.ndarray, sizes: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of several pages as (steps, pages, inputs), and which steps there are."""
    out, there = np.zeros((max(sizes), len(sizes), x.shape[1]), x.dtype), np.zeros((max(sizes), len(sizes)), bool)
    at = 0
    for p, n in enumerate(sizes):
        out[:n, p], there[:n, p] = x[at:at + n], True
        at += n
    return out, there


def _path(text: str) -> tuple[str, ...]:
    return tuple(re.findall(r"[a-z0-9]+", text))


def practice_page(draw: np.random.Generator, texts: Sequence[str]) -> tuple[list[Block], list[int]]:
    """A made-up page: sections of other blocks around, and at times inside, an article."""
    page: list[Block] = []
    labels: list[int] = []
    outer = ("html", "body") + (("div",) if draw.random() < 0.3 else ())

    def block(path: tuple[str, ...], label: int, linked: bool) -> None:
        words = texts[draw.integers(len(texts))].split()
        most = len(words) if label and draw.random() < 0.8 else int(draw.choice([1, 3, 12, 40]))
        text = " ".join(words[:max(1, most)])
        page.append(Block(path + (("a",) if linked else ()), text, len(text) if linked else 0))
        labels.append(label)

    def other(before: tuple[str, ...]) -> None:
        path = _path(SURROUNDINGS[draw.integers(len(SURROUNDINGS))])
        linked = draw.random() < (0.8 if "li" in path else 0.2)
        for _ in range(draw.integers(1, 7 if "li" in path else 3)):
            block(before + path, 0, linked)

    for _ in range(draw.integers(0, 4)):
        other(outer)
    inner = outer + _path(ARTICLES[draw.integers(len(ARTICLES))].replace("body", ""))
    loose = draw.random() < 0.1
    for n in range(draw.integers(1, 12)):
        kind = "h1" if n == 0 and draw.random() < 0.8 else str(draw.choice(
            ["p", "p", "p", "p", "p b", "h2", "ul li", "blockquote", "p a", "pre", "td", "header h1"]))
        block(inner + (() if loose else _path(kind)), 1, False)
        if draw.random() < 0.06:
            other(inner)
    for _ in range(draw.integers(0, 5)):
        other(outer if draw.random() < 0.8 else inner)
    return page, labels


def fitted(texts: Sequence[str], pages: int = 1_500, epochs: int = 8, batch: int = 25, rate: float = 0.01) -> Labeller:
    """Train with Adam on ``pages`` made-up pages filled with ``texts``."""
    draw, reader = np.random.default_rng(0), Reader()
    shape = {f"{w}_{k}": s for w in ("on", "back") for k, s in (
        ("in", (INPUTS, 4 * HIDDEN)), ("state", (HIDDEN, 4 * HIDDEN)), ("bias", (4 * HIDDEN,)))}
    shape |= {"label": (2 * HIDDEN,), "label_bias": ()}
    model = Labeller({k: draw.normal(0, 0.1, s) for k, s in shape.items()})
    made = sorted((practice_page(draw, texts) for _ in range(pages)), key=lambda p: len(p[0]))
    sets = []
    for i in range(0, pages, batch):
        some = made[i:i + batch]
        sizes = [len(p) for p, _ in some]
        x, there = _padded(reader.vectors([p for p, _ in some]), sizes)
        y, _ = _padded(np.concatenate([labels for _, labels in some])[:, None].astype(float), sizes)
        sets.append((x.astype(np.float64), there, y[:, :, 0]))
    first, second = ({k: np.zeros(s) for k, s in shape.items()} for _ in range(2))
    step = 0
    for epoch in range(epochs):
        for k in draw.permutation(len(sets)):
            step += 1
            for name, g in model.gradients(*sets[k]).items():
                first[name] = 0.9 * first[name] + 0.1 * g
                second[name] = 0.999 * second[name] + 0.001 * g * g
                move = first[name] / (1 - 0.9 ** step) / (np.sqrt(second[name] / (1 - 0.999 ** step)) + 1e-8)
                model.weights[name] = model.weights[name] - rate * (1 - epoch / epochs) * move
    return Labeller({k: np.asarray(v, np.float32) for k, v in model.weights.items()})


def labelled(model: Labeller, reader: Reader, pages: Sequence[Sequence[Block]], most: int = 20_000) -> list[str]:
    """The article text of each page; pages of similar length are read side by side, about ``most`` steps at once."""
    out = [""] * len(pages)
    order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
    while order:
        n = max(1, min(len(order), most // len(pages[order[0]])))
        while n > 1 and n * len(pages[order[n - 1]]) > most:
            n //= 2
        some, order = order[:n], order[n:]
        x, there = _padded(reader.vectors([pages[i] for i in some]), [len(pages[i]) for i in some])
        chosen = model.scores(x, there) >= 0.5
        for p, i in enumerate(some):
            out[i] = "\n".join(b.text for b, keep in zip(pages[i], chosen[:, p]) if keep)
    return out


def _extractor(model: Labeller, rows: int = 500):
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader()
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.slice(at, rows)
                texts = labelled(model, reader, [blocks(p.as_py() or "") for p in part.column("page")])
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())],
                                                 names=["row", "text"])
    return extract


def page_labeller(pages: DataFrame, html_column: str = "html", most: int = 200,
                  most_bytes: int = 100_000) -> Labeller:
    """A labeller whose practice pages are filled with texts of at most ``most`` pages.

    These are the different pages with the smallest hashes, so the same pages
    give the same labeller however they are stored. Pages of more than
    ``most_bytes`` bytes are left out here only; :func:`main_text` reads every
    page whole. The hashes are chosen first, as every task offers ``most`` of them.
    """
    short = pages.select(pages[html_column].cast("string").alias("html")).where(
        F.octet_length("html").between(1, most_bytes)).select("html", F.xxhash64("html").alias("place"))
    chosen = short.select("place").distinct().orderBy("place").limit(most)
    some = short.join(F.broadcast(chosen), "place").dropDuplicates(["place"]).collect()
    texts = [b.text for r in sorted(some, key=lambda r: r["place"]) for b in blocks(r["html"])]
    return fitted(texts or ["A page without text."])


def main_text(pages: DataFrame, model: Labeller, html_column: str = "html") -> DataFrame:
    """``pages`` with ``text``: article blocks in page order, one per line.

    A null or empty page, and one without article blocks, has an empty text.
    Unclosed elements, broken tags and cut-off pages are read as far as they go.
    """
    rows = packed(pages, page=pages[html_column].cast("string"))
    schema = StructType().add(rows.schema["row"]).add("text", StringType())
    return unpacked(rows.mapInArrow(_extractor(model), schema), "text")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return main_text(pages, page_labeller(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
