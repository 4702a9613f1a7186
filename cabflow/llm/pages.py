"""Main text of web pages: a recurrent network labels every text block of a page as article or not.

A page is a sequence of leaf blocks. Each block is described by its tag path (element names, classes,
ids and roles) and its hashed words, and a bidirectional LSTM reads the whole sequence, so each decision
knows what stands before and after. The network is trained on invented pages in which every block's
role is known.
"""

from __future__ import annotations

import html as entities
import random
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.llm import neural

PATH_SIZE, WORD_SIZE = 512, 32

#: Elements whose content is no text, and those that never have content.
RAW = ("script", "style", "noscript", "template", "svg", "iframe", "textarea", "select", "button")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that stand within a line of text and so don't end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())

TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(RAW)})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

Block = tuple[tuple[str, ...], str]


def blocks(page: str) -> list[Block]:
    """The leaf blocks of a page in order: the names on the tag path, and the text on one line.

    Character references are decoded after the markup is gone, so an escaped tag stays text.
    """
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(entities.unescape("".join(parts)).split())
        if text:
            path = tuple(x for _, names in stack for x in names)
            found.append((path + (("link",) if 2 * linked > len(text) else ()), text))
        parts.clear()
        linked = 0

    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at : token.start()])
            if stack and stack[-1][0] == "a":
                linked += token.start() - at
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close()
        elif name == "br":
            parts.append(" ")
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif name not in VOID:
            if name not in INLINE:  # a new block ends an open paragraph or item of the same kind
                while stack and (stack[-1][0] in INLINE or stack[-1][0] == "p" or stack[-1][0] == name == "li"):
                    stack.pop()
            words = [w for m in NAMES.finditer(token[4]) for w in re.split(r"[^a-z0-9]+", (m[2] or m[3] or m[4] or "").lower()) if w]
            stack.append((name, () if name in INLINE else (f"<{name}>", *words)))
    parts.append(page[at:])
    close()
    return found


@lru_cache(maxsize=1 << 16)
def _bucket(word: str, size: int) -> int:
    return crc32(word.encode("utf-8", "surrogatepass")) % size


def features(page: Sequence[Block]) -> np.ndarray:
    """One vector per block: its tag path, its words, and how long it is."""
    out = np.zeros((len(page), PATH_SIZE + WORD_SIZE + 2), np.float32)
    for row, (path, text) in zip(out, page, strict=True):
        for name in path:
            row[_bucket(name, PATH_SIZE)] = 1
        words = text.split(" ")
        for word in words:
            row[PATH_SIZE + _bucket(word[:12], WORD_SIZE)] += 1 / len(words)
        row[-2:] = np.log1p(len(words)) / 5, text[-1:] in ".!?"
    return out


# ---- Invented pages with known roles ----------------------------------------------------------------

#: Class and id names that web pages commonly give to the article and to what surrounds it.
ARTICLE_NAMES = "article article-body post post-content entry entry-content content main-content story story-body text body-text page-content".split()
OTHER_NAMES = (
    "ad ads advert advertisement banner sponsor sponsored promo sidebar side menu navbar nav navigation breadcrumb cookie cookies notice consent gdpr alert "
    "newsletter subscribe signup comments comment comment-list disqus replies related recommended share social footer copyright header masthead topbar "
    "login search widget popup modal legal tags pagination"
).split()


def invented_page(rng: random.Random) -> tuple[str, list[bool]]:
    """A page of invented words, and for each of its blocks whether it belongs to the article."""
    word = lambda: "".join(rng.choice("aeiouaeiounrstlmdcphé") for _ in range(rng.randint(1, 10)))
    line = lambda low, high: " ".join(word() for _ in range(rng.randint(low, high))).capitalize() + rng.choice([".", ".", ".", "!", "", " |"])
    out, labels = [], []

    def put(markup: str, article: bool, n: int = 1) -> None:
        out.append(markup)
        labels.extend([article] * n)

    def other(inside: bool = False) -> None:
        name, kind = rng.choice(OTHER_NAMES), rng.random()
        tag = rng.choice(["div", "section", "aside", "ul", "div"] if inside else ["nav", "header", "footer", "aside", "form", "div", "div", "section"])
        plain = tag in ("nav", "header", "footer", "aside", "form") and rng.random() < 0.5
        out.append(f"<{tag}>" if plain else f'<{tag} {rng.choice(["class", "class", "id"])}="{name}">')
        if kind < 0.4:
            for _ in range(rng.randint(1, 6)):
                put(f"<li><a href='/{word()}'>{line(1, 3)}</a></li>", False)
        elif kind < 0.7:
            put(line(1, 14), False)
        else:
            for _ in range(rng.randint(1, 4)):
                put(f"<p>{line(1, 40)}</p>", False)
        out.append(f"</{tag}>")

    put(f"<html><head><title>{line(2, 8)}</title></head><body>", False)
    for _ in range(rng.randint(0, 4)):
        other()
    tag = rng.choice(["article", "article", "main", "div"])
    out.append(f"<{tag}>" if tag != "div" and rng.random() < 0.6 else f'<{tag} class="{rng.choice(ARTICLE_NAMES)}">')
    if rng.random() < 0.8:
        put(f"<h1>{line(1, 10)}</h1>", True)
    for _ in range(rng.randint(0, 14)):
        if rng.random() < 0.06:
            other(inside=True)
        kind = rng.choice(["p"] * 8 + ["h2", "li", "blockquote", "pre", "td"])
        put(f"<{kind}>{line(1, rng.choice([3, 20, 120]))}</{kind}>", True)
    if rng.random() < 0.2:
        other(inside=True)
    out.append(f"</{tag}>")
    for _ in range(rng.randint(0, 4)):
        other()
    return "".join(out), labels


def _padded(pages: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, pages))
    x, mask = np.zeros((steps, len(pages), pages[0].shape[1]), np.float32), np.zeros((steps, len(pages)), np.float32)
    for i, page in enumerate(pages):
        x[: len(page), i], mask[: len(page), i] = page, 1
    return x, mask


@lru_cache(maxsize=2)
def train(steps: int = 300, hidden: int = 16, batch: int = 24, seed: int = 5, examples=invented_page) -> neural.Params:
    """Fit the network on ``steps`` batches of pages from ``examples(random generator)``."""
    rng = random.Random(seed)
    params = neural.new_params(PATH_SIZE + WORD_SIZE + 2, hidden, 2, seed)
    optimiser = neural.Adam(params, 0.02)
    for step in range(steps):
        pages = [examples(rng) for _ in range(batch)]
        x, mask = _padded([features(blocks(page)) for page, _ in pages])
        labels = np.zeros(mask.shape, np.int64)
        for i, (_, roles) in enumerate(pages):
            labels[: len(roles), i] = roles
        optimiser.update(neural.gradient(params, x, mask, labels, crf=False), 1 - 0.95 * step / steps)
    return params


def main_texts(params: neural.Params, pages: Sequence[str]) -> list[str]:
    """The article blocks of each page, one per line."""
    cut = [blocks(page) for page in pages]
    out = [""] * len(pages)
    order = sorted((i for i, page in enumerate(cut) if page), key=lambda i: len(cut[i]))
    low = 0
    while low < len(order):  # pages of about the same number of blocks together
        high = low + 1
        while high < len(order) and (high + 1 - low) * len(cut[order[high]]) <= 4096:
            high += 1
        part = order[low:high]
        scores = neural.scores(params, *_padded([features(cut[i]) for i in part]))
        for column, i in enumerate(part):
            article = scores[: len(cut[i]), column, 1] > scores[: len(cut[i]), column, 0]
            out[i] = "\n".join(text for (_, text), yes in zip(cut[i], article, strict=True) if yes)
        low = high
    return out


def extract(pages: DataFrame, *, keep: Sequence[str] = ("page_id", "url"), html: str = "html", params: neural.Params | None = None) -> DataFrame:
    """``keep`` columns and ``text``, the main text of each whole page.

    White space inside a block becomes one space, and blocks are joined in page order by a line feed. Null
    and empty pages, and pages without an article, have an empty text. Every row is read by itself.
    """
    params = params or train()
    kept = pages.select(*keep, F.coalesce(F.col(html), F.lit("")).alias("__html"))
    schema = T.StructType([*kept.schema.fields[:-1], T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                texts = main_texts(params, part.column(len(keep)).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], [*keep, "text"])

    return kept.mapInArrow(run, schema)
