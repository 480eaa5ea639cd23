"""Main text of web pages: a bidirectional LSTM labels every text block of a page."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that end a block of text.
BLOCKS = frozenset("""address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section select summary table tbody td tfoot th
thead tr ul""".split())
#: Elements whose text a browser does not show in the page.
HIDDEN = frozenset("script style head title template noscript svg iframe object textarea".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that the start of a block closes if they are still open within the same container.
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
              "th": {"td", "th"}, "option": {"option"}}
_SPACE = re.compile(r"\s+")
_WORD = re.compile(r"[^\W_]+")
PATH, WORDS = 96, 48
SIZE = PATH + WORDS + 4
#: Units of the LSTM in each direction.
UNITS = 12


def _path_places(tag: str, names: str) -> frozenset[int]:
    """Places of an element's tag and names, and of their parts, in the path part of a block's vector."""
    parts = (part for name in (tag, *names.split()) for part in (name, *re.split(r"[-_]+", name)))
    return frozenset(crc32(part.encode("utf-8", "replace")) % PATH if len(part) < 40 else 0 for part in parts)


class _Reader(HTMLParser):
    """Collects the text blocks of a page with the elements around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        #: Open elements, each with the places of its own path's names in a block's vector.
        self.open: list[tuple[str, frozenset[int]]] = []
        self.blocks: list[tuple[frozenset[int], str, int]] = []
        self.text: list[str] = []
        self.linked = self.hidden = self.links = 0

    def flush(self) -> None:
        if text := _SPACE.sub(" ", "".join(self.text)).strip():
            self.blocks.append((self.open[-1][1] if self.open else frozenset(), text, self.linked))
        self.text, self.linked = [], 0

    def _close(self, place: int) -> None:
        for tag, _ in self.open[place:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[place:]

    def handle_starttag(self, tag, attrs):
        if tag == "body":  # ends a head that was left open
            self._close(next((i for i, x in enumerate(self.open) if x[0] == "head"), len(self.open)))
        if tag in BLOCKS:
            self.flush()
            closed = _CLOSED_BY.get(tag, set()) | {"p"}
            for place in range(len(self.open) - 1, -1, -1):
                if self.open[place][0] in closed:
                    self._close(place)
                    break
                if self.open[place][0] in BLOCKS:
                    break
        if tag == "br":
            self.text.append(" ")
        if tag not in VOID:
            names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            around = self.open[-1][1] if self.open else frozenset()
            own = _path_places(tag, names.lower())
            self.open.append((tag, around if own <= around else around | own))
            self.hidden += tag in HIDDEN
            self.links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag == "svg":  # elements of HTML itself stay open in spite of the slash
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.flush()
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                self._close(place)
                break

    def handle_data(self, data):
        if not self.hidden:
            self.text.append(data)
            self.linked += len(data) if self.links else 0


def read_blocks(html: str) -> list[tuple[frozenset[int], str, int]]:
    """Text blocks in page order: places of the tags and names around the block, its text, and its characters in links."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.flush()
    return reader.blocks


def describe(blocks: list[tuple[frozenset[int], str, int]]) -> np.ndarray:
    """A vector for each block: hashed path, hashed words, share of links, length, place in the page."""
    made = np.zeros((len(blocks), SIZE), np.float32)
    for i, (path, text, linked) in enumerate(blocks):
        made[i, list(path)] = 1
        words = _WORD.findall(text.lower())
        places = np.bincount([crc32(w.encode("utf-8", "replace")) % WORDS for w in words], minlength=WORDS)
        made[i, PATH:PATH + WORDS] = places / max(len(words), 1) ** 0.5 / 4
        made[i, -4:] = linked / len(text), np.log1p(len(words)) / 6, i / len(blocks), 1
    return made


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x.clip(-30, 30)))


def _forward(x: np.ndarray, w: np.ndarray, u: np.ndarray, mask: np.ndarray):
    """Outputs of an LSTM for sequences ``x`` (steps, pages, features), and what its gradient needs."""
    steps, pages, _ = x.shape
    h, c, kept, out = np.zeros((pages, UNITS)), np.zeros((pages, UNITS)), [], np.zeros((steps, pages, UNITS))
    given = x @ w
    for t in range(steps):
        z = given[t] + h @ u
        i, f, o = (_sigmoid(z[:, k * UNITS:(k + 1) * UNITS]) for k in range(3))
        g, on = np.tanh(z[:, 3 * UNITS:]), mask[t][:, None]
        new = (f * c + i * g) * on
        kept.append((h, c, i, f, o, g, np.tanh(new), on))
        c = new
        out[t] = h = o * np.tanh(new) * on
    return out, kept


def _backward(x: np.ndarray, u: np.ndarray, kept: list, d_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input and recurrent weights."""
    d_w, d_u = np.zeros((x.shape[2], 4 * UNITS)), np.zeros_like(u)
    d_h = d_c = np.zeros(d_out.shape[1:])
    for t in reversed(range(len(x))):
        h, c, i, f, o, g, new, on = kept[t]
        d_h = (d_h + d_out[t]) * on
        d_c = (d_c + d_h * o * (1 - new ** 2)) * on
        d_z = np.concatenate([d_c * g * i * (1 - i), d_c * c * f * (1 - f), d_h * new * o * (1 - o), d_c * i * (1 - g ** 2)], axis=1)
        d_w += x[t].T @ d_z
        d_u += h.T @ d_z
        d_h, d_c = d_z @ u.T, d_c * f
    return d_w, d_u


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x, mask = np.zeros((longest, len(pages), SIZE), np.float32), np.zeros((longest, len(pages)), np.float32)
    for k, page in enumerate(pages):
        x[:len(page), k], mask[:len(page), k] = page, 1
    return x, mask


def probabilities(pages: list[np.ndarray], weights: dict[str, np.ndarray]) -> list[np.ndarray]:
    """For each page the probability of each block to belong to the main text."""
    x, mask = _padded(pages)
    ahead, _ = _forward(x, weights["w0"], weights["u0"], mask)
    back, _ = _forward(x[::-1], weights["w1"], weights["u1"], mask[::-1])
    p = _sigmoid(np.concatenate([ahead, back[::-1]], axis=2) @ weights["v"] + weights["b"] + x @ weights["s"])
    return [p[:len(page), k] for k, page in enumerate(pages)]


def train(pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 25, seed: int = 5) -> dict[str, np.ndarray]:
    """Weights fitted with Adam to pages whose blocks are labelled 1 (main text) or 0."""
    rng = np.random.default_rng(seed)
    shapes = {"w0": (SIZE, 4 * UNITS), "u0": (UNITS, 4 * UNITS), "w1": (SIZE, 4 * UNITS), "u1": (UNITS, 4 * UNITS),
              "v": (2 * UNITS,), "b": (), "s": (SIZE,)}
    weights = {k: rng.normal(size=s) * 0.15 for k, s in shapes.items()}
    first, second, step = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2)), None, 0
    first, second = first
    for _ in range(epochs):
        order = rng.permutation(len(pages))
        for at in range(0, len(pages), 50):
            chosen, step = order[at:at + 50], step + 1
            x, mask = _padded([pages[i] for i in chosen])
            wanted = np.zeros(mask.shape)
            for k, i in enumerate(chosen):
                wanted[:len(labels[i]), k] = labels[i]
            ahead, kept0 = _forward(x, weights["w0"], weights["u0"], mask)
            back, kept1 = _forward(x[::-1], weights["w1"], weights["u1"], mask[::-1])
            both = np.concatenate([ahead, back[::-1]], axis=2)
            error = (_sigmoid(both @ weights["v"] + weights["b"] + x @ weights["s"]) - wanted) * mask / mask.sum()
            d_both = error[..., None] * weights["v"]
            slopes = dict(zip(("w0", "u0"), _backward(x, weights["u0"], kept0, d_both[..., :UNITS])))
            slopes |= dict(zip(("w1", "u1"), _backward(x[::-1], weights["u1"], kept1, d_both[::-1, :, UNITS:])))
            slopes |= {"v": (both * error[..., None]).sum((0, 1)), "b": error.sum(), "s": (x * error[..., None]).sum((0, 1))}
            for k, slope in slopes.items():
                slope = slope + 1e-5 * weights[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope ** 2
                weights[k] = weights[k] - 0.02 * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    return weights


#: Parts of a page around its article: element, names, elements of the blocks inside.
_AROUND = [
    ("nav", "", "li a"), ("nav", "menu", "li a"), ("ul", "menu", "li a"), ("header", "", "p"), ("header", "site-header", "a"),
    ("div", "header", "p"), ("div", "ad", ""), ("div", "ads banner", "p"), ("div", "advert sponsored", "p"), ("aside", "", "p"),
    ("aside", "sidebar", "li a"), ("div", "sidebar widget", "li a"), ("div", "related", "li a"), ("div", "cookie notice", "p"),
    ("div", "cookie-banner", ""), ("div", "notice alert", ""), ("div", "popup newsletter", "p"), ("form", "", "p"), ("form", "search", "label"),
    ("section", "comments", "p"), ("div", "comments", "p"), ("div", "comment reply", "p"), ("ol", "comment-list", "li p"),
    ("footer", "", ""), ("footer", "footer", "p"), ("div", "footer copyright", "p"), ("div", "share social", "a"), ("div", "breadcrumb", "a"),
]
_WITHIN = [("article", ""), ("article", ""), ("article", "post"), ("main", ""), ("div", "content"), ("div", "article-body"),
           ("div", "post entry-content"), ("section", "story text"), ("div", "main")]


def example_page(seed: int) -> tuple[str, str]:
    """A made-up page and its main text, to learn from: parts in random order around an article."""
    pick, letters = random.Random(seed), "etaonrishdlucméüß"

    def text(low: int, high: int) -> str:
        return " ".join("".join(pick.choices(letters, k=pick.randint(1, 9))) for _ in range(pick.randint(low, high)))

    def part(tag: str, names: str, inner: str) -> str:
        start = f'<{tag} class="{names}">' if names else f"<{tag}>"
        tags = inner.split()
        body = "".join("".join(f"<{t}>" for t in tags) + text(1, pick.choice([4, 12, 50])) + "".join(f"</{t}>" for t in reversed(tags))
                       for _ in range(pick.randint(1, 7 if tags else 1)))
        return f"{start}{body}</{tag}>"

    tag, names = pick.choice(_WITHIN)
    blocks = [("h1", text(2, 12))] * (pick.random() < 0.9)
    blocks += [(pick.choice(["p"] * 9 + ["h2", "li", "blockquote", "td", "pre"]), text(1, pick.choice([3, 20, 90])))
               for _ in range(pick.choice([1, 2, 4, 8, 20, 40]))]
    article = f'<{tag} class="{names}">' if names else f"<{tag}>"
    inside = part(*pick.choice(_AROUND)) if pick.random() < 0.25 else ""
    place = pick.randint(1, len(blocks))
    article += "".join(f"<{t}>{x}</{t}>" + inside * (i == place) for i, (t, x) in enumerate(blocks, 1)) + f"</{tag}>"
    above, below = ([part(*x) for x in pick.sample(_AROUND, pick.randint(0, 4))] for _ in range(2))
    return f"<html><body>{''.join(above)}{article}{''.join(below)}</body></html>", "\n".join(x for _, x in blocks)


@cache
def trained(examples: int = 300) -> dict[str, np.ndarray]:
    """Weights learned from ``examples`` made-up pages."""
    pages, labels = [], []
    for seed in range(examples):
        html, main = example_page(seed)
        blocks, wanted = read_blocks(html), set(main.split("\n"))
        pages.append(describe(blocks))
        labels.append(np.array([text in wanted for _, text, _ in blocks], float))
    return train(pages, labels)


def main_texts(htmls: list[str | None], weights: dict[str, np.ndarray]) -> list[str]:
    """The main text of each page: its blocks, one a line; empty if it has none."""
    pages = [read_blocks(html or "") for html in htmls]
    texts = [""] * len(pages)
    order = sorted((i for i, page in enumerate(pages) if page), key=lambda i: len(pages[i]))
    start = 0
    while start < len(order):  # pages of like length, of bounded size together
        end = start + 1
        while end < len(order) and (end - start) < 256 and (end - start + 1) * len(pages[order[end]]) < 20_000:
            end += 1
        for i, p in zip(order[start:end], probabilities([describe(pages[i]) for i in order[start:end]], weights)):
            texts[i] = "\n".join(text for (_, text, _), x in zip(pages[i], p) if x >= 0.5)
        start = end
    return texts


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of the main text of every page.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are left out. Character
    references are decoded; white space within a block becomes one space. A null, empty or blank
    page has an empty text. Repeated rows stay; an empty table gives an empty result.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trained())

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = main_texts(part.column(2).to_pylist(), shared.value)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
            .mapInArrow(labelled, "page_id long, url string, text string, n_chars long"))
