"""Score texts with a small causal self-attention model, beside a word count model as a yardstick.

The corpus tells how often subword ids follow each other. The attention model reads ids in overlapping
windows and corrects those counts by what stands further back: it predicts the class of the next id, and
within the class the counts decide. Each token is scored once, by the window that gives it the most
context. All counts cover all training documents. Frequent words and pairs of ids, of which there can only
be a bounded number, are sent to every task; the others are looked up by a join.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from cabflow.llm import neural
from cabflow.llm import textblocks as tb
from cabflow.llm.steps import stored

CONTEXT, OVERLAP = 32, 8
#: Words with at least this share of all tokens are sent to every task, so there are at most 1 / share.
FREQUENT = 1 / 200_000
#: The same for pairs of neighbouring subword ids.
FREQUENT_PAIR = 1 / 500_000
#: Subword ids that one task trains on, and weights that are averaged together.
PART_IDS, PIECE = 1 << 22, 1 << 14
#: Bytes of text whose distinct words are split into subwords together.
WORD_BLOCK = 4 << 20
#: The end of a text, as a token of its own in the word counts.
END = np.uint64(1)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Subwords:
    """Subword ids of many words at once. ``vocabulary`` is a tokenizer's JSON text."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.size = self.tokenizer.get_vocab_size() + 1
        self.end = self.size - 1
        # Words are split with a blank before them, which byte-level vocabularies write as this letter.
        self.begins = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(self.end)] + [True])

    def distinct(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
        """The ids of all distinct words one after the other, how many each has, and which distinct word each word is."""
        _, first, which = np.unique(words, return_index=True, return_inverse=True)
        raw = data.tobytes()
        texts = [" " + raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        # Many words in one line cost far less than each by itself. Their blanks tell them apart again.
        lines = ["".join(texts[i : i + 1000]) for i in range(0, len(texts), 1000)]
        ids = self._encoded(lines)
        at = np.flatnonzero(self.begins[ids])
        if len(at) == len(texts):
            return ids, np.diff(np.append(at, len(ids))), which
        split = [self._encoded([text]) for text in texts]
        return np.concatenate(split), np.array([len(part) for part in split]), which

    def _encoded(self, texts: list[str]) -> np.ndarray:
        parts = [np.zeros(0, np.int64)]
        for low in range(0, len(texts), 16):  # what the tokenizer returns is far larger than the ids
            found = self.tokenizer.encode_batch_fast(texts[low : low + 16], add_special_tokens=False)
            parts += [np.array(x.ids, np.int64) for x in found]
        return np.concatenate(parts)

    def split(self, *text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after the other, and how many each word has."""
        ids, counts, which = self.distinct(*text)
        begins, n = np.cumsum(counts) - counts, counts[which]
        return ids[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + begins[which].repeat(n)], n

    def items(self, texts: int, *text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What to count, and how often it occurs: each id with the one after it, and each id by itself.

        After a word's last id, and at the start of a text, comes a beginning.
        """
        ids, counts, which = self.distinct(*text)
        after = np.append(ids[1:], self.end)
        after[np.cumsum(counts)[counts > 0] - 1] = self.end
        times = np.bincount(which, minlength=len(counts)).repeat(counts)
        ends = [self.end * self.size + self.end, self.end + self.size**2]
        return np.concatenate((ids * self.size + after, ids + self.size**2, ends)), np.concatenate((times, times, [texts, texts]))


@dataclass
class Follows:
    """How likely an id is after another one, from counts. The last id ends a text.

    What begins a word hardly depends on the id before it. So a pair only says that a word begins, for which
    the last id stands, and all beginnings share one set of counts.
    """

    size: int
    begins: np.ndarray  # whether each id begins a word or ends a text
    usual: np.ndarray  # share of each id in the corpus
    first: np.ndarray  # share of each id in all beginnings
    kinds: np.ndarray  # how many different ids come after each id
    seen: np.ndarray  # how often each id has one after it, and its kinds
    stops: np.ndarray  # probability after each id of a beginning
    keys: np.ndarray  # id * size + next id, of the frequent pairs inside words in order
    shares: np.ndarray  # probability of each frequent pair's next id
    least: float  # how often a frequent pair occurs at least
    n_ids: int  # in the corpus

    @classmethod
    def of(cls, counts: DataFrame, subwords: Subwords) -> Follows:
        """``counts`` has rows (item, n) as ``Subwords.items`` makes them."""
        size, begins = subwords.size, subwords.begins
        pairs = counts.where(F.col("item") < size * size)
        before = pairs.groupBy(F.expr(f"item div {size}").alias("id")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).toArrow()
        single = counts.where(F.col("item") >= size * size).toArrow()
        kinds, seen, stops, usual = np.ones(size), np.ones(size), np.zeros(size), np.full(size, 0.1)
        kinds[before["id"].to_numpy()] = before["kinds"].to_numpy()
        seen[before["id"].to_numpy()] = before["n"].to_numpy() + before["kinds"].to_numpy()
        usual[single["item"].to_numpy() - size * size] += single["n"].to_numpy()
        inside = F.col("item") % size != size - 1
        word = pairs.where(~inside).toArrow()
        stops[word["item"].to_numpy() // size] = word["n"].to_numpy()
        least = float(before["n"].to_numpy().sum() * FREQUENT_PAIR)
        frequent = pairs.where(inside & (F.col("n") >= least)).orderBy("item").toArrow()
        keys = frequent["item"].to_numpy()
        first, n_ids = usual * begins, int(single["n"].to_numpy().sum())
        return cls(size, begins, usual / usual.sum(), first / first.sum(), kinds, seen, stops / seen, keys, frequent["n"].to_numpy() / seen[keys // size], least, n_ids)

    @property
    def rest(self) -> np.ndarray:
        """Probability after each id that its pairs leave open."""
        return self.kinds / self.seen

    def share(self, before: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each id after the one before it, and the places where a rare pair may add its ``gains``."""
        found = self.stops[before] * self.first[ids]
        inner = np.flatnonzero(~self.begins[ids])
        known = np.zeros(len(inner), bool)
        if len(self.keys):
            keys = before[inner] * self.size + ids[inner]
            place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = self.keys[place] == keys
            found[inner] = np.where(known, self.shares[place], 0.0)
        return found + self.rest[before] * self.usual[ids], inner[~known]

    def gains(self, counts: DataFrame) -> DataFrame:
        """(item, gain) of the rare pairs: what each occurrence adds to the log10 probability without them."""
        rare = counts.where((F.col("item") < self.size**2) & (F.col("item") % self.size != self.size - 1) & (F.col("n") < self.least))
        size, kinds, usual = self.size, self.kinds, self.usual

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                before, ids = np.divmod(batch.column(0).to_numpy(), size)
                gain = np.log10(1 + batch.column(1).to_numpy() / (kinds[before] * usual[ids]))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(gain)], ["item", "gain"])

        return rare.select("item", "n").mapInArrow(run, "item long, gain double")

    def class_shares(self, counts: DataFrame, classes: np.ndarray, n: int) -> np.ndarray:
        """Probability of each class of ids after each id, from all pairs."""
        size = self.size

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                before, ids = np.divmod(batch.column(0).to_numpy(), size)
                yield pa.RecordBatch.from_arrays([pa.array(before * n + classes[ids]), batch.column(1)], ["cell", "n"])

        inside = counts.where((F.col("item") < size * size) & (F.col("item") % size != size - 1)).select("item", "n")
        cells = inside.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        table = np.zeros(size * n)
        table[cells["cell"].to_numpy()] = cells["n"].to_numpy()
        table = table.reshape(size, n) / self.seen[:, None]
        return table + np.outer(self.rest, np.bincount(classes, self.usual, n)) + np.outer(self.stops, np.bincount(classes, self.first, n))


@dataclass
class Model:
    params: neural.Params
    follows: Follows
    classes: np.ndarray  # of each id
    counted: np.ndarray  # log of each class's counted probability after each id

    def predictions(self, ids: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Scores of the next class after each id of the windows (windows, CONTEXT)."""
        p = self.params
        x = p["id"][ids] + p["place"]
        q, k, v = x @ p["q"], x @ p["k"], x @ p["v"]
        a = np.exp(np.clip(q @ k.transpose(0, 2, 1) * np.float32(p["q"].shape[1] ** -0.5), -30, 30)) * np.tri(CONTEXT, dtype=np.float32)
        a /= a.sum(2, keepdims=True)
        h = x + (a @ v) @ p["o"]
        if keep is not None:
            keep += [x, q, k, v, a, h]
        return h @ p["out"] + self.counted[ids]

    def within_class(self, line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of each id of a line but the first, given its class and the id before, and places of rare pairs."""
        before, ids = line[:-1], line[1:]
        share, rare = self.follows.share(before, ids)
        return np.log10(share) - self.counted[before, self.classes[ids]] / np.log(10), rare

    def gradient(self, ids: np.ndarray, targets: np.ndarray) -> tuple[neural.Params, np.ndarray]:
        """The gradient, where ``id`` has only the rows of the ids that occur, and these ids."""
        p, kept, scale = self.params, [], np.float32(self.params["q"].shape[1] ** -0.5)
        s = self.predictions(ids, kept)
        x, q, k, v, a, h = kept
        e = np.exp(s - s.max(2, keepdims=True))
        ds = (e / e.sum(2, keepdims=True) - np.eye(s.shape[2], dtype=np.float32)[targets]) / targets.size
        flat = lambda m: m.reshape(-1, m.shape[-1])
        g = {"out": flat(h).T @ flat(ds)}
        dh = ds @ p["out"].T
        g["o"] = flat(a @ v).T @ flat(dh)
        dc = dh @ p["o"].T
        da, dv = dc @ v.transpose(0, 2, 1), a.transpose(0, 2, 1) @ dc
        dz = a * (da - (da * a).sum(2, keepdims=True)) * scale
        dq, dk = dz @ k, dz.transpose(0, 2, 1) @ q
        for name, d in (("q", dq), ("k", dk), ("v", dv)):
            g[name] = flat(x).T @ flat(d)
        dx = dh + dq @ p["q"].T + dk @ p["k"].T + dv @ p["v"].T
        g["place"] = dx.sum(0)
        order = np.argsort(ids, axis=None, kind="stable")
        used, first = np.unique(ids.ravel()[order], return_index=True)
        g["id"] = np.add.reduceat(flat(dx)[order], first)
        return g, used


def new_model(follows: Follows, counts: DataFrame, *, classes: int = 16, width: int = 16, seed: int = 3) -> Model:
    """A model that knows the counts alone. Classes hold about equal numbers of tokens."""
    order = np.argsort(-follows.usual, kind="stable")
    group = np.empty(follows.size, np.int64)
    group[order] = np.minimum(np.cumsum(follows.usual[order]) * classes, classes - 1)
    rng = np.random.default_rng(seed)
    make = lambda *shape: (rng.standard_normal(shape) * 0.2).astype(np.float32)
    # With no output weights yet, the model begins as the counts alone.
    params = {"id": make(follows.size, width), "place": make(CONTEXT, width), "out": np.zeros((width, classes), np.float32)}
    params |= {name: make(width, width) for name in "qkvo"}
    counted = np.log(follows.class_shares(counts, group, classes) + 1e-12).astype(np.float32)
    return Model(params, follows, group, counted)


def train(model: Model, ids: np.ndarray, *, steps: int = 600, batch: int = 64, rate: float = 0.003, seed: int = 3) -> None:
    """Fit the model on all of a sequence of ids, in ``steps`` steps or as many as it takes to read it once."""
    rng = np.random.default_rng(seed)
    optimiser = neural.Adam(model.params, rate)
    padded = np.pad(ids, (0, CONTEXT + 1), mode="wrap")
    windows = np.arange(0, len(ids), CONTEXT)
    steps = max(steps, -(-len(windows) // batch))
    passes = -(-steps * batch // len(windows))
    starts = np.concatenate([rng.permutation(windows) for _ in range(passes)])
    for step in range(steps):
        window = padded[starts[step * batch : (step + 1) * batch, None] + np.arange(CONTEXT + 1)]
        found, used = model.gradient(window[:, :-1], model.classes[window[:, 1:]])
        optimiser.update(found, 1 - 0.95 * step / steps, {"id": used})


def sequence(texts: pa.Array, subwords: Subwords) -> np.ndarray:
    """The ids of all texts one after the other, with an end before the first and after each."""
    parts = [np.array([subwords.end])]
    for _, _, data, offsets in tb.blocks(texts, WORD_BLOCK):
        lower, starts, ends, words, begins = _words(data, offsets)
        ids, n = subwords.split(lower, starts, ends, words)
        parts.append(np.insert(ids, np.concatenate(([0], np.cumsum(n)))[begins[1:]], subwords.end))
    return np.concatenate(parts)


def fit(model: Model, docs: DataFrame, key: str, text: str, n_ids: int, vocabulary: str) -> None:
    """Fit the model on every document, in parts of about ``PART_IDS`` ids that are trained side by side.

    Each round has twice as many parts as the one before. They all begin with the weights found so far, and
    their mean, by the number of ids, is what the next round begins with. So each document is read for
    training in one part only, and the parts don't depend on how the table is stored.
    """
    parts = n_ids // PART_IDS + 1
    order = F.xxhash64(key, text)
    dealt = docs.where(F.length(text) > 0).select(F.pmod(order, F.lit(parts)).alias("part"), order.alias("order"), F.col(text).alias("text"))
    shapes = {name: value.shape for name, value in model.params.items()}
    done, many = 0, 1
    while done < parts:

        def run(table: pa.Table) -> pa.Table:
            ids = sequence(table.sort_by([("order", "ascending"), ("text", "ascending")])["text"].combine_chunks(), Subwords(vocabulary))
            train(model, ids)
            flat = np.concatenate([value.ravel() for value in model.params.values()]).astype(np.float64) * len(ids)
            pieces = [flat[low : low + PIECE] for low in range(0, len(flat), PIECE)]
            return pa.table({"piece": pa.array(range(len(pieces)), pa.int64()), "n": pa.array([len(ids)] * len(pieces), pa.int64()), "sums": pa.array(pieces, pa.list_(pa.float64()))})

        def add(table: pa.Table) -> pa.Table:
            total = np.sum([x.values.to_numpy() for x in table["sums"]], axis=0) / table["n"].to_numpy().sum()
            return pa.table({"piece": table["piece"][:1], "mean": pa.array([total], pa.list_(pa.float64()))})

        trained = dealt.where(F.col("part").between(done, done + many - 1)).groupBy("part").applyInArrow(run, "piece long, n long, sums array<double>")
        means = trained.groupBy("piece").applyInArrow(add, "piece long, mean array<double>").toArrow().sort_by("piece")
        if len(means):
            flat = means["mean"].combine_chunks().flatten().to_numpy().astype(np.float32)
            ends = np.cumsum([int(np.prod(shape)) for shape in shapes.values()])
            model.params = {name: part.reshape(shape) for (name, shape), part in zip(shapes.items(), np.split(flat, ends[:-1]), strict=True)}
        done, many = done + many, 2 * many


def score(model: Model, ids: np.ndarray, offsets: np.ndarray, end: int, chunk: int = 256) -> tuple[np.ndarray, pa.Array]:
    """log10 probability of each text, its end included, and its pairs of ids that are not among the frequent ones.

    ``offsets`` tells where each text's ids begin.
    """
    counts = np.diff(offsets)
    rows = np.repeat(np.arange(len(counts)), counts)
    line = np.full(len(ids) + len(counts) + CONTEXT + 1, end, np.int64)  # each text comes after an end
    line[np.arange(len(ids)) + rows + 1] = ids
    begins = offsets[:-1] + np.arange(len(counts))
    within, rare = model.within_class(line)
    pairs = _lists(line[rare] * model.follows.size + line[rare + 1], np.searchsorted(begins, rare, side="right") - 1, len(counts))
    step = CONTEXT - OVERLAP
    windows = np.maximum(0, -(-(counts + 1 - CONTEXT) // step)) + 1
    row = np.repeat(np.arange(len(counts)), windows)
    number = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    out = np.zeros(len(counts))
    for low in range(0, len(row), chunk):
        r, n = row[low : low + chunk], number[low : low + chunk]
        place = (n * step)[:, None] + np.arange(CONTEXT)
        # Tokens that an earlier window has scored, and those after the text's end, don't count here.
        counted = (place <= counts[r][:, None]) & ((n == 0)[:, None] | (np.arange(CONTEXT) >= OVERLAP))
        at = np.minimum(begins[r][:, None] + place, len(line) - 2)
        s, target = model.predictions(line[at]), line[at + 1]
        top = s.max(2)
        chosen = np.take_along_axis(s, model.classes[target][:, :, None], 2)[:, :, 0]
        logs = (chosen - top - np.log(np.exp(s - top[:, :, None]).sum(2))) / np.log(10) + within[at]
        out += np.bincount(r, (logs * counted).sum(1), len(counts))
    return out, pairs


def _lists(values: np.ndarray, rows: np.ndarray, n: int) -> pa.Array:
    """A list for each of ``n`` rows; ``rows`` is in order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)), pa.array(values))


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    lower = tb.LOWER[data]
    starts, ends = tb.runs(tb.NOT_SPACE[lower], offsets)
    return lower, starts, ends, _hashes(lower, starts, ends), np.searchsorted(starts, offsets)


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The words' hashes. Sums take many times the memory of the text, so they cover a part of it at a time."""
    hashes = np.empty(len(starts), np.uint64)
    edges = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), tb.BLOCK_BYTES // 2)), len(starts)))
    for low, high in pairwise(edges.tolist()):
        first = starts[low]
        sums = tb.prefix_sums(data[first : ends[high - 1]])
        hashes[low:high] = tb.slice_hashes(sums, starts[low:high] - first, ends[low:high] - first)
    return hashes


def text_counts(texts: pa.Array, subwords: Subwords) -> Iterator[pa.RecordBatch]:
    """(pair, item, n) of each block of texts in turn, so that no more than one block's words are held at once."""
    for low, high, data, offsets in tb.blocks(texts, WORD_BLOCK):
        lower, starts, ends, words, _ = _words(data, offsets)
        kinds, n = np.unique(np.append(words, np.full(high - low, END)), return_counts=True)
        yield _counted(False, kinds.view(np.int64), n)
        items, times = subwords.items(high - low, lower, starts, ends, words)
        kinds, which = np.unique(items, return_inverse=True)
        yield _counted(True, kinds, np.bincount(which, times).astype(np.int64))


def _counted(pair: bool, items: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(n), pair)), pa.array(items), pa.array(n)], ["pair", "item", "n"])


def corpus_counts(docs: DataFrame, text: str, vocabulary: str) -> DataFrame:
    """(pair, item, n) over all texts: words by their hashes with ``END`` once per text, and ``Subwords.items``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(vocabulary)
        for batch in batches:
            yield from text_counts(batch.column(0), subwords)

    return docs.select(text).mapInArrow(run, "pair boolean, item long, n long").groupBy("pair", "item").agg(F.sum("n").alias("n"))


def score_texts(
    docs: DataFrame,
    trains: Column,
    *,
    key: str = "doc_id",
    text: str = "text",
    tokenizer: str | None = None,
) -> DataFrame:
    """One row per document: key, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    Documents where ``trains`` is true are learned from; null counts as false. Tokens are runs of characters
    other than ASCII white space, with A-Z in lower case, and one end per text. ``base_score`` is the log10
    probability under the training documents' word counts with one added to each, ``score`` that of the
    attention model with the counted pairs. The attention model and the counts learn from all training documents.
    Null and empty texts are a single end.
    ``tokenizer`` is the path of a byte-level vocabulary on the calling machine.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        vocabulary = file.read()
    learned = docs.where(F.coalesce(trains, F.lit(False)))
    seen = stored(corpus_counts(learned, text, vocabulary))
    counts = seen.where("not pair").select(F.col("item").alias("word"), "n")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    table = counts.where(F.col("n") >= max(2, total * FREQUENT)).toArrow()
    order = np.argsort(known := table["word"].to_numpy().view(np.uint64))
    known, gains = known[order], np.log10(table["n"].to_numpy()[order] + 1.0)

    subwords = Subwords(vocabulary)
    pairs = seen.where("pair").select("item", "n")
    follows = Follows.of(pairs, subwords)
    model = new_model(follows, pairs)
    fit(model, learned, key, text, follows.n_ids, vocabulary)

    kept = docs.select(key, (~F.coalesce(trains, F.lit(False))).alias("held_out"), F.col(text).alias("__text"))
    added = T.StructType.fromDDL("n_tokens long, known long, gain double, score double, rare array<long>, rare_pairs array<long>")
    schema = T.StructType([*kept.schema.fields[:-1], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Subwords(vocabulary)
        for batch in batches:
            for low, high, data, offsets in tb.blocks(batch.column(2), WORD_BLOCK):
                lower, starts, ends, words, begins = _words(data, offsets)
                ids, n = splitter.split(lower, starts, ends, words)
                scores, rare_pairs = score(model, ids, np.concatenate(([0], np.cumsum(n)))[begins], splitter.end)
                counts = np.diff(begins)
                words = np.insert(words, begins[1:], END)
                rows = np.repeat(np.arange(high - low), counts + 1)
                place = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
                found = known[place] == words if len(known) else np.zeros(len(words), bool)
                gain = np.bincount(rows[found], gains[place[found]], high - low)
                rare = _lists(words[~found].view(np.int64), rows[~found], high - low)
                columns = [pa.array(counts + 1), pa.array(np.bincount(rows[found], minlength=high - low)), pa.array(gain), pa.array(scores), rare, rare_pairs]
                yield pa.RecordBatch.from_arrays([x.slice(low, high - low) for x in batch.columns[:2]] + columns, schema.names)

    scored = stored(kept.mapInArrow(run, schema).withColumn("__row", F.monotonically_increasing_id()))
    # What no training document has adds nothing, so only matches are needed.
    rare_words = scored.select("__row", F.explode("rare").alias("word")).join(counts, "word")
    rare_pairs = scored.select("__row", F.explode("rare_pairs").alias("item")).join(follows.gains(pairs), "item")
    rare = (
        rare_words.select("__row", F.lit(1).alias("word"), F.log10(F.col("n") + 1).alias("word_gain"), F.lit(0.0).alias("pair_gain"))
        .union(rare_pairs.select("__row", F.lit(0), F.lit(0.0), "gain"))
        .groupBy("__row")
        .agg(F.sum("word").alias("more"), F.sum("word_gain").alias("rare_gain"), F.sum("pair_gain").alias("pair_gain"))
    )
    zero = lambda c: F.coalesce(c, F.lit(0))
    base = F.col("gain") + zero("rare_gain") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))
    return scored.join(rare, "__row", "left").select(
        key, "held_out", "n_tokens", (F.col("known") + zero("more")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"), (F.col("score") + zero("pair_gain")).alias("score"),
    )
