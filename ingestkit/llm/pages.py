"""Main text of web pages, chosen block by block with a recurrent network.

A page is a sequence of text blocks. Each is described by the elements around it
(tags and class names) and by its words, both hashed. A bidirectional LSTM reads
the sequence, so each decision sees the whole page. It is trained here, on a
bounded sample of pages: blocks in ``article`` or ``main`` are examples of main
text. For training, pages also get altered copies with other usual element names
and with more blocks of other kinds, so that it doesn't depend on one layout.
"""

from __future__ import annotations

import random
import zlib
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.llm import arrays

#: Elements whose content is no text of the page.
HIDDEN = {"head", "script", "style", "noscript", "template", "title", "svg", "iframe", "object"}
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements inside a line; all others begin and end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "br", "wbr", "img"}
MAIN = {"article", "main"}
#: Places of other text: elements or class names.
OTHER = ("nav", "footer", "aside", "header", "form", "button", "div.ad", "div.advert", "div.sidebar", "div.menu", "div.cookie-notice",
         "div.notice", "div.banner", "div.comments", "section.comments", "ul.comment-list", "div.newsletter", "div.related", "div.share")
#: Other usual places of main text.
BODY = ("article", "main", "div.content", "div.post", "div.entry-content", "section.article-body")

PATH_VALUES, WORD_VALUES = 96, 32
FEATURES = PATH_VALUES + WORD_VALUES + 2
HIDDEN_UNITS = 12


class BlockReader(HTMLParser):
    """Collects a page's text blocks as (elements around it, text, characters in links)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []
        self.blocks: list[tuple[tuple[str, ...], str, int]] = []
        self.text: list[str] = []
        self.linked = self.hidden = self.links = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((tuple(name for tag, name in self.open if tag not in INLINE), text, self.linked))
        self.text, self.linked = [], 0

    def close_from(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[at:]

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.end_block()
            if tag in ("p", "li"):  # these can stay open; the next one ends them
                last = next((i for i in reversed(range(len(self.open))) if self.open[i][0] not in INLINE), None)
                if last is not None and self.open[last][0] == tag:
                    self.close_from(last)
        if tag in ("body",):
            self.close_from(next((i for i, x in enumerate(self.open) if x[0] in HIDDEN), len(self.open)))
        if tag not in VOID:
            held = dict(attrs)
            names = f"{held.get('class') or ''} {held.get('id') or ''} {held.get('role') or ''}".split()
            self.open.append((tag, ".".join([tag, *names])))
            self.hidden += tag in HIDDEN
            self.links += tag == "a"

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        at = next((i for i in reversed(range(len(self.open))) if self.open[i][0] == tag), None)
        if at is not None:
            self.close_from(at)

    def handle_data(self, data):
        if not self.hidden:
            self.text.append(data)
            self.linked += len(data) if self.links else 0


def read_blocks(html: str) -> list[tuple[tuple[str, ...], str, int]]:
    """The text blocks of a page in order. Malformed markup is read as far as it goes."""
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


def _place(text: str, values: int) -> int:
    return zlib.crc32(text.encode(errors="replace")) % values


def describe(blocks: list[tuple[tuple[str, ...], str, int]]) -> np.ndarray:
    """One row of features for each block."""
    out = np.zeros((len(blocks), FEATURES), np.float32)
    for row, (path, text, linked) in zip(out, blocks):
        for name in path:
            tag, *names = name.lower().split(".")
            row[_place(tag, PATH_VALUES)] = 1
            for part in names:
                for word in part.replace("_", "-").split("-"):
                    row[_place(f".{word}", PATH_VALUES)] = 1
        words = text.lower().split()
        for word, n in Counter(words).items():
            row[PATH_VALUES + _place(word, WORD_VALUES)] += n / len(words)
        row[-2:] = np.log1p(len(text)) / 8, linked / max(1, len(text))
    return out


def examples(html: str, seed: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Features and labels of a page and of three altered copies of it."""
    rnd, blocks = random.Random(seed), read_blocks(html)
    is_main = [bool(MAIN & {x.split(".")[0] for x in path}) for path, _, _ in blocks]
    if not any(is_main):
        return []
    found = [(describe(blocks), np.array(is_main, np.float32))]
    other = [x for x, m in zip(blocks, is_main) if not m] or blocks
    for _ in range(3):
        body, new, labels = rnd.choice(BODY), [], []
        for (path, text, linked), main in zip(blocks, is_main):
            while rnd.random() < 0.2:  # a block of another kind, also inside the main part
                around = ("html", "body", *([body] if main else []), rnd.choice(OTHER), *rnd.choice(((), ("p",), ("ul", "li"))))
                new.append((around, rnd.choice(other if rnd.random() < 0.5 else blocks)[1], 0))
                labels.append(False)
            new.append((tuple(body if x.split(".")[0] in MAIN else x for x in path), text, linked))
            labels.append(main)
        found.append((describe(new), np.array(labels, np.float32)))
    return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM over block features with one output per block."""

    def __init__(self, seed: int = 0):
        rnd, h = np.random.default_rng(seed), HIDDEN_UNITS
        self.weights = {}
        for way in ("forth", "back"):
            self.weights[f"{way}_in"] = rnd.normal(0, 0.2, (FEATURES, 4 * h)).astype(np.float32)
            self.weights[f"{way}_own"] = rnd.normal(0, 0.2, (h, 4 * h)).astype(np.float32)
            self.weights[f"{way}_bias"] = np.repeat([0, 1, 0, 0], h).astype(np.float32)  # remembers at first
        self.weights["out"] = rnd.normal(0, 0.2, (2 * h, 1)).astype(np.float32)
        self.weights["out_bias"] = np.zeros(1, np.float32)

    def _run(self, way: str, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each block (pages by blocks by units), and what learning needs."""
        h = HIDDEN_UNITS
        given, own = x @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"], self.weights[f"{way}_own"]
        state, memory = np.zeros((len(x), h), np.float32), np.zeros((len(x), h), np.float32)
        out, steps = np.zeros((*x.shape[:2], h), np.float32), []
        for t in range(x.shape[1]) if way == "forth" else reversed(range(x.shape[1])):
            z = given[:, t] + state @ own
            gates, new = _sigmoid(z[:, :3 * h]), np.tanh(z[:, 3 * h:])
            put, keep, show = gates[:, :h], gates[:, h:2 * h], gates[:, 2 * h:]
            on = mask[:, t:t + 1]
            after = (keep * memory + put * new) * on
            steps.append((t, state, memory, put, keep, show, new, np.tanh(after), on))
            memory, state = after, show * np.tanh(after) * on
            out[:, t] = state
        return out, steps

    def chances(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """The chance of each block to be main text."""
        both = np.concatenate([self._run(way, x, mask)[0] for way in ("forth", "back")], 2)
        return _sigmoid(both @ self.weights["out"] + self.weights["out_bias"])[..., 0]

    def _gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        h, runs = HIDDEN_UNITS, {way: self._run(way, x, mask) for way in ("forth", "back")}
        both = np.concatenate([runs["forth"][0], runs["back"][0]], 2)
        error = (_sigmoid(both @ self.weights["out"] + self.weights["out_bias"]) - labels[..., None]) * mask[..., None] / mask.sum()
        found = {"out": np.einsum("pth,pto->ho", both, error), "out_bias": error.sum((0, 1))}
        for i, way in enumerate(("forth", "back")):
            own, outer = self.weights[f"{way}_own"], error @ self.weights["out"][i * h:(i + 1) * h].T
            found[f"{way}_own"], dz_all = np.zeros_like(own), np.zeros((*x.shape[:2], 4 * h), np.float32)
            d_state = d_memory = np.zeros((len(x), h), np.float32)
            for t, state, memory, put, keep, show, new, shown, on in reversed(runs[way][1]):
                d_state = (d_state + outer[:, t]) * on
                d_memory = (d_memory + d_state * show * (1 - shown**2)) * on
                dz = np.concatenate([d_memory * new * put * (1 - put), d_memory * memory * keep * (1 - keep),
                                     d_state * shown * show * (1 - show), d_memory * put * (1 - new**2)], 1)
                found[f"{way}_own"] += state.T @ dz
                dz_all[:, t] = dz
                d_state, d_memory = dz @ own.T, d_memory * keep
            found[f"{way}_in"], found[f"{way}_bias"] = np.einsum("ptf,ptz->fz", x, dz_all), dz_all.sum((0, 1))
        return found

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 12, rate: float = 0.02) -> None:
        """Learns from (features, labels) of pages by Adam, in batches of pages of similar length."""
        first, second, step = {}, {}, 0
        batches = [_padded([pages[i] for i in own]) for own in _batches([len(x) for x, _ in pages], 32)]
        for turn in range(rounds):
            for at in np.random.default_rng(turn).permutation(len(batches)):
                step += 1
                for name, g in self._gradients(*batches[at]).items():
                    first[name] = 0.9 * first.get(name, 0) + 0.1 * g
                    second[name] = 0.99 * second.get(name, 0) + 0.01 * g * g
                    self.weights[name] = (self.weights[name] - rate * (first[name] / (1 - 0.9**step)) / (
                        np.sqrt(second[name] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)


def _batches(lengths: list[int], pages: int, cells: int = 20_000) -> Iterator[list[int]]:
    """Groups of pages of similar length: at most so many pages, and blocks with padding unless one page has more."""
    own: list[int] = []
    for i in sorted(range(len(lengths)), key=lengths.__getitem__):
        if own and (len(own) == pages or lengths[i] * (len(own) + 1) > cells):
            yield own
            own = []
        own.append(i)
    if own:
        yield own


def _padded(pages: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    most = max(len(x) for x, _ in pages)
    x, mask, labels = np.zeros((len(pages), most, FEATURES), np.float32), np.zeros((len(pages), most), np.float32), np.zeros((len(pages), most), np.float32)
    for i, (features, own) in enumerate(pages):
        x[i, :len(features)], mask[i, :len(features)], labels[i, :len(features)] = features, 1, own
    return x, mask, labels


def fit_labeller(pages: DataFrame, key: str = "page_id", html: str = "html", sample: int = 240) -> BlockLabeller:
    """Trains the network on ``sample`` whole pages, chosen by a hash of the key.

    Pages without an ``article`` or ``main`` element teach nothing. Only block
    features reach the driver.
    """
    schema = T.StructType([T.StructField("x", T.BinaryType()), T.StructField("labels", T.BinaryType())])
    chosen = (pages.where(F.col(html).rlike("(?i)<(article|main)[ >]")).select(F.xxhash64(key).alias("place"), F.col(html).alias("html"))
              .orderBy("place", F.xxhash64("html")).limit(sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for seed, page in zip(batch.column("place").to_pylist(), batch.column("html").to_pylist()) for x in examples(page, seed)]
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x, _ in found], pa.binary()),
                                              pa.array([y.tobytes() for _, y in found], pa.binary())], names=schema.names)

    rows = chosen.mapInArrow(run, schema).collect()
    model = BlockLabeller()
    if rows:
        model.fit([(np.frombuffer(r.x, np.float32).reshape(-1, FEATURES), np.frombuffer(r.labels, np.float32)) for r in rows])
    return model


def extract_text(pages: DataFrame, model: BlockLabeller, html: str = "html") -> DataFrame:
    """The pages with one more column, ``text``: their main text, one line for each block.

    A null, empty or text-free page has an empty text. A column that is already
    named ``text`` is replaced.
    """
    held, pages = pages.sparkSession.sparkContext.broadcast(model), pages.drop("text")
    schema = T.StructType([*pages.schema, T.StructField("text", T.StringType())])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.blocks(batches, html):
            found = [read_blocks(page or "") for page in batch.column(html).to_pylist()]
            texts = [""] * len(found)
            full = [i for i, blocks in enumerate(found) if blocks]
            for own in _batches([len(found[i]) for i in full], 64):
                x, mask, _ = _padded([(describe(found[full[i]]), np.zeros(len(found[full[i]]), np.float32)) for i in own])
                for i, chances in zip(own, held.value.chances(x, mask)):
                    texts[full[i]] = "\n".join(text for (_, text, _), chance in zip(found[full[i]], chances) if chance > 0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=names)

    return pages.mapInArrow(run, schema)
