"""Personal data in texts: patterns with check digits, and a character model for what they miss.

The model is a bidirectional LSTM over characters with CRF transitions, trained from labelled spans. It
reads the whole text in overlapping windows, as spelled-out addresses and some passwords are letters only.
Where windows overlap, each character takes the label of the window in whose middle it stands, so a span
is found once and whole.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.llm import neural
from cabflow.llm import textblocks as tb

KINDS = ("email", "ip", "card", "phone", "secret")
#: Characters in a window for training and for reading, and those at either end that only give context.
WINDOW, READ, MARGIN = 64, 256, 16

Span = tuple[str, int, int]

LOCAL = r"A-Za-z0-9._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = re.compile(rf"[{LOCAL}]+\Z")
#: Both of the next two lie within one of these.
NUMBERS = re.compile(r"[0-9][0-9 .-]{6,}")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Does the last digit check the others, as on payment cards?"""
    values = [int(x) for x in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * x, 10)) for x in values[1::2]]) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = at = 0
    while (at := text.find("@", at)) >= 0:
        low = at
        while low > done and (text[low - 1] in _LOCAL_CHARACTERS):
            low -= 1
        match = DOMAIN.match(text, at) if low < at else None
        if match:
            yield low, match.end()
            done = match.end()
        at = match.end() if match else at + 1


_LOCAL_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")


def pattern_spans(text: str) -> list[Span]:
    """Addresses, IP numbers, card numbers and international phone numbers that pass their checks."""
    found = [("email", *x) for x in _emails(text)]
    small = lambda part: len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
    numbers = [m.span() for m in NUMBERS.finditer(text)]
    found += [("ip", *m.span()) for part in numbers for m in IP.finditer(text, *part) if all(map(small, m[0].split(".")))]
    cards = (m for part in numbers for m in CARD.finditer(text, *part))
    for kind, matches, low, high in (("card", cards, 12, 19), ("phone", PHONE.finditer(text), 9, 15)):
        for m in matches:
            digits = re.sub("[^0-9]", "", m[0])
            if low <= len(digits) <= high and (kind == "phone" or luhn(digits)):
                found.append((kind, *m.span()))
    return ordered(found)


def ordered(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


# ---- Labelled examples ------------------------------------------------------------------------------


def _pick(rng: random.Random, letters: str, low: int, high: int) -> str:
    return "".join(rng.choice(letters) for _ in range(rng.randint(low, high)))


def example(rng: random.Random) -> tuple[str, list[Span]]:
    """An invented line of words with numbers of all sorts and labelled spans of personal data."""
    lower, digits, hexa = string.ascii_lowercase, string.digits, "0123456789abcdef"
    word = lambda: _pick(rng, lower + "eeaaiionrst" + "éüñß" * rng.randint(0, 1), 1, 11)
    number = lambda n: _pick(rng, digits, n, n)
    quote = rng.choice(['"', "'", ""])
    personal = {
        "email": lambda: rng.choice([
            f"{word()}.{number(2)}@{word()}.{word()}.com", f"{word()}@{word()}.org", f"{word()} (at) {word()}{number(1)}.net", f"{word()}{number(2)}[at]{word()}.com",
            f"{word()} {rng.choice(['(at)', '[at]'])} {word()}.{rng.choice(['com', 'org', 'net', 'example'])}", f"{word()}.{word()}{rng.choice(['(at)', '[at]'])}{word()}.{rng.choice(['com', 'org', 'net'])}",
        ]),
        "ip": lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        "card": lambda: rng.choice(["", " ", "-"]).join(number(4) for _ in range(4)),
        "phone": lambda: rng.choice([
            f"+{rng.randint(1, 99)} ({number(3)}) {number(3)}-{number(4)}", f"({number(3)}) {number(3)}-{number(4)}", f"{number(3)}-{number(3)}-{number(4)}", f"+{number(2)} {number(3)} {number(7)}", f"0{number(3)}/{number(7)}",
        ]),
        "secret": lambda: rng.choice([
            _pick(rng, "AKIS", 4, 4) + _pick(rng, string.ascii_uppercase + digits, 16, 16), f"password={_pick(rng, hexa, 10, 24)}", f"token = {quote}{_pick(rng, hexa, 32, 40)}{quote}",
            f"api_key: {_pick(rng, string.ascii_letters + digits, 20, 40)}", f"pwd={_pick(rng, string.ascii_letters + digits, 8, 16)}",
            f"{rng.choice(['password', 'passwd', 'pwd'])}{rng.choice(['=', ': ', ' = '])}{quote}{_pick(rng, rng.choice([lower, string.ascii_letters]), 8, 20)}{quote}",
            f"{rng.choice(['password', 'passwd', 'pwd'])}{rng.choice(['=', ': '])}{word()}{_pick(rng, lower, 6, 10)}",
        ]),
    }
    plain = [
        lambda: str(rng.randint(0, 2030)), lambda: f"{rng.randint(0, 12)}.{rng.randint(0, 99)}", lambda: f"{rng.randint(1, 9)}.", lambda: f"version {rng.randint(1, 9)}.{rng.randint(0, 9)}.{rng.randint(0, 9)}",
        lambda: f"{rng.randint(1900, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}", lambda: f"{rng.randint(0, 23)}:{number(2)}", lambda: f"${rng.randint(1, 999)},{number(3)}.{number(2)}", lambda: f"{word()}{rng.randint(1, 99)}",
        lambda: f"{rng.randint(1, 99)}%", lambda: f"[{rng.randint(1, 99)}]", lambda: f"{rng.randint(1, 400)}-{rng.randint(1, 400)}", lambda: f"@{word()}", lambda: f"{rng.randint(1, 99)}/{rng.randint(1, 99)}", lambda: f"{word()} = {rng.randint(0, 99)}",
        lambda: f"{rng.randint(1, 999)},{number(3)},{number(3)}", lambda: f"({word()})", lambda: f"[{word()}]", lambda: f"{word()}: {word()}", lambda: f"{word()} = {word()}", lambda: f"{word()}.{word()}",
        lambda: f"{word()}={quote}{word()}{quote}", lambda: f"{word()}_{word()}({word()})", lambda: f"<{word()}>", lambda: _pick(rng, lower, 10, 24), lambda: rng.choice(["password", "at", "token", "(at)"]),
    ]
    text, spans = "", []
    loud = rng.random() < 0.15  # some lines are all capitals
    for _ in range(rng.randint(8, 20)):
        choice = rng.random()
        if choice < 0.12:
            kind = rng.choice(KINDS)
            part = personal[kind]()
            spans.append((kind, len(text), len(text) + len(part)))
        else:
            part = rng.choice(plain)() if choice < 0.24 else word()
            part = part.upper() if loud else part.capitalize() if rng.random() < 0.15 else part
        text += part + rng.choice([" ", "!! "] * 4 * loud or [" "] * 8 + [", ", ". ", ".\n", "\n"])
    return text, spans


# ---- The model --------------------------------------------------------------------------------------


_CODES = np.concatenate([np.ones(33), np.arange(2, 96), [97]]).astype(np.int64)


def encode(text: str) -> np.ndarray:
    """A number from 1 to 97 for each character: printable ASCII by itself, white space, and all others."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _CODES[np.minimum(points, 127)]


@lru_cache(maxsize=2)
def train(steps: int = 350, hidden: int = 24, batch: int = 40, seed: int = 7, examples=example) -> neural.Params:
    """Fit the model on ``steps`` batches of labelled lines from ``examples(random generator)``."""
    rng = random.Random(seed)
    params = neural.new_params(98, hidden, len(KINDS) + 1, seed)
    optimiser = neural.Adam(params, 0.02)
    mask = np.ones((WINDOW, batch), np.float32)
    for step in range(steps):
        x, labels = np.zeros((WINDOW, batch), np.int64), np.zeros((WINDOW, batch), np.int64)
        for i in range(batch):
            text, spans = examples(rng)
            marks = np.zeros(len(text), np.int64)
            for kind, low, high in spans:
                marks[low:high] = KINDS.index(kind) + 1
            start = rng.randint(-WINDOW // 4, max(0, len(text) - WINDOW // 2))  # before and after a text is padding
            low, high = max(start, 0), min(start + WINDOW, len(text))
            x[low - start : high - start, i], labels[low - start : high - start, i] = encode(text[low:high]), marks[low:high]
        optimiser.update(neural.gradient(params, x, mask, labels, crf=True), 1 - 0.95 * step / steps)
    return params


def model_spans(params: neural.Params, texts: Sequence[str], batch: int = 1024) -> list[list[Span]]:
    """The spans that the model finds in each text."""
    step = READ - 2 * MARGIN
    codes = [np.pad(encode(text), (MARGIN, READ)) for text in texts]  # windows may begin before a text and end after it
    first = np.cumsum([0, *map(len, codes)])
    places = np.concatenate([np.arange(0, len(text), step) + low for text, low in zip(texts, first, strict=False)] or [first[:0]])
    joined = np.concatenate([*codes, np.zeros(0, np.int64)])
    labels = np.zeros(len(joined), np.int8)
    for part in np.array_split(places, -(-len(places) // batch)) if len(places) else []:
        found = neural.decode(neural.symbol_scores(params, joined[part + np.arange(READ)[:, None]]), params["trans"])
        labels[part + np.arange(step)[:, None]] = found[MARGIN:-MARGIN]
    labels = [labels[low:high] for low, high in zip(first[:-1], first[1:], strict=True)]
    return [_runs(text, marks[: len(text)]) for text, marks in zip(texts, labels, strict=True)]


def _runs(text: str, labels: np.ndarray) -> list[Span]:
    """Spans of equal labels, set to whole words without punctuation around them."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], labels, [0]))))
    found: list[Span] = []
    for low, high in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        if not labels[low]:
            continue
        kind = KINDS[labels[low] - 1]
        while low > 0 and not text[low - 1].isspace():
            low -= 1
        while high < len(text) and not text[high].isspace():
            high += 1
        while low < high and (text[low].isspace() or text[low] in "\"',;:.<["):
            low += 1
        # A closing quote stays if the span holds its opening one.
        while low < high and (text[high - 1] in " \t\n,;:.!?>]" or text[high - 1] in "\"'" and text[low:high].count(text[high - 1]) % 2):
            high -= 1
        if high - low >= 7 and not (found and found[-1][2] > low):
            found.append((kind, low, high))
    return found


def all_spans(params: neural.Params, texts: Sequence[str]) -> list[tuple[list[Span], list[Span]]]:
    """For each text the pattern spans, and these together with the model's spans that touch none of them."""
    out = []
    for text, learned in zip(texts, model_spans(params, texts), strict=True):
        base = pattern_spans(text)
        out.append((base, ordered([*base, *(s for s in learned if all(s[2] <= b[1] or s[1] >= b[2] for b in base))])))
    return out


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))


def find(docs: DataFrame, *, keep: Sequence[str] = ("doc_id",), text: str = "text", params: neural.Params | None = None) -> DataFrame:
    """``keep`` columns, ``pattern_spans`` and ``spans`` (both kinds together) of each whole text.

    Positions count characters, the end excluded, and spans come by start. Null and empty texts have
    none. Rows are read one by one, so repeated rows repeat their result.
    """
    params = params or train()
    kept = docs.select(*keep, F.col(text).alias("__text"))
    schema = T.StructType([*kept.schema.fields[:-1], T.StructField("pattern_spans", SPANS), T.StructField("spans", SPANS)])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))
    as_rows = lambda spans: [{"kind": k, "start": a, "stop": b} for k, a, b in spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(len(keep))
            base, both = [], []
            # Many texts at once cost less for each, as all of their windows are read side by side.
            for low, high, _, _ in tb.blocks(column):
                for a, b in all_spans(params, [text or "" for text in column.slice(low, high - low).to_pylist()]):
                    base.append(as_rows(a))
                    both.append(as_rows(b))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(base, kind), pa.array(both, kind)], [*keep, "pattern_spans", "spans"])

    return kept.mapInArrow(run, schema)


def mask(docs: DataFrame, *, text: str = "text", length: str | None = "n_chars", params: neural.Params | None = None) -> DataFrame:
    """The documents with each span replaced by its kind, such as ``<EMAIL>``, and all their columns.

    Where spans overlap, the first covers the rest of the stretch. ``length``, if the table has it, is set
    to the new number of characters. Null texts stay null.
    """
    packed = docs.select(F.struct("*").alias("__row"), F.col(text).alias("text"))
    found = find(packed, keep=["__row"], params=params)
    old = F.col("__row").getField(text)
    new = F.expr("""aggregate(spans, named_struct('text', '', 'at', 0L),
        (done, span) -> named_struct(
            'text', if(span.start < done.at, done.text, concat(done.text, substring(__old, int(done.at) + 1, int(span.start - done.at)), '<', upper(span.kind), '>')),
            'at', greatest(done.at, span.stop)),
        done -> concat(done.text, substring(__old, int(done.at) + 1)))""")
    masked = found.withColumn("__old", old).withColumn("__new", F.when(F.size("spans") > 0, new).otherwise(F.col("__old")))
    changed = {text: F.col("__new")}
    if length in docs.columns:
        changed[length] = F.when(F.size("spans") > 0, F.char_length("__new").cast(docs.schema[length].dataType)).otherwise(F.col("__row").getField(length))
    return masked.select(*(changed.get(c, F.col("__row").getField(c)).alias(c) for c in docs.columns))
