"""Turn texts into fill-in-the-middle examples: two cuts, and sentinels that tell the parts apart.

Cuts fall between code points, so a cut's place in the UTF-8 bytes has to be found from a number of code
points. Texts are read as 64-bit words. A few operations on whole words mark the bytes that end a code
point, and a running count of the marks tells which word holds the wanted one. Its place within the word
follows from the counts up to each byte, which one multiplication gives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.llm import textblocks as tb

LOW = np.uint64(0x0101010101010101)  # the lowest bit of each byte
HIGH = np.uint64(0x8080808080808080)  # the highest bit of each byte


@dataclass(frozen=True)
class Sentinels:
    """The strings before the prefix, the suffix and the middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def all(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


class CodePoints:
    """Counts code points in UTF-8 bytes and finds where the n-th one ends."""

    def __init__(self, data: np.ndarray):
        words = np.zeros(len(data) // 8 + 2, np.uint64)
        words.view(np.uint8)[: len(data)] = data
        following = words >> np.uint64(8)
        following[:-1] |= words[1:] << np.uint64(56)
        # A byte ends a code point unless the next one continues it, that is, begins with the bits 10.
        self.ends = ~(following & ~(following << np.uint64(1))) & HIGH
        self.upto = np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)

    def before(self, offsets: np.ndarray) -> np.ndarray:
        """How many code points end before each byte offset."""
        word, byte = offsets >> 3, (offsets & 7).astype(np.uint64)
        later = self.ends[word] >> (byte * np.uint64(8))
        return self.upto[word] - np.bitwise_count(later)

    def end_of(self, numbers: np.ndarray) -> np.ndarray:
        """The byte offset at which code point ``numbers`` (from 1) ends; 0 for number 0."""
        word = np.searchsorted(self.upto, numbers)
        left = (numbers - self.upto[word] + np.bitwise_count(self.ends[word])).astype(np.uint64)
        counts = (self.ends[word] >> np.uint64(7)) * LOW  # byte i: the marks in bytes 0 to i
        reached = np.bitwise_count(((counts | HIGH) - left * LOW) & HIGH)
        return np.where(numbers > 0, 8 * word + 9 - reached, 0)


def draws(key: Column, seed: int) -> list[Column]:
    """Four reproducible numbers below 2**32 for each key; a null key counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def to_infill(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", seed: int = 1, percent: int = 90, suffix_first: int = 20, sentinels: Sentinels = Sentinels()
) -> DataFrame:
    """One row per document: key, ``n`` code points, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``percent`` of the texts are cut at two places drawn from the key and ``seed``. Most become ``psm``: prefix,
    suffix, middle. ``suffix_first`` percent of them become ``spm``: suffix, prefix, middle. The others stay
    ``plain``, as do empty and null texts and those that hold a sentinel themselves; they have no part
    lengths. Rows that repeat a key are cut at places drawn alike.
    """
    names = ["first", "second", "chosen", "order"]
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), *(d.alias(name) for d, name in zip(draws(F.col(key), seed), names, strict=True)))
    result = "n long, form string, prefix_chars long, middle_chars long, output string"
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), *T.StructType.fromDDL(result).fields])
    before_prefix, before_suffix, before_middle = marks = [x.encode() for x in sentinels.all()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn = [batch.column(i).to_numpy() for i in range(2, 6)]
            for low, high, data, offsets in tb.blocks(batch.column(1)):
                first, second, chosen, order = (x[low:high] for x in drawn)
                points = CodePoints(data)
                done = points.before(offsets)
                n = np.diff(done)
                cuts = np.sort([first % (n + 1), second % (n + 1)], axis=0)
                places = np.where(cuts > 0, points.end_of(done[:-1] + cuts), offsets[:-1])
                forms = np.where((n == 0) | (chosen % 100 >= percent), "plain", np.where(order % 100 < suffix_first, "spm", "psm")).astype(object)
                content, made = data.tobytes(), []
                for i, (start, a, b, stop) in enumerate(zip(offsets[:-1].tolist(), *places.tolist(), offsets[1:].tolist(), strict=True)):
                    whole = content[start:stop]
                    if forms[i] == "plain" or any(mark in whole for mark in marks):
                        forms[i] = "plain"
                        made.append(whole)
                        continue
                    prefix, suffix = before_prefix + content[start:a], before_suffix + content[b:stop]
                    parts = (prefix, suffix) if forms[i] == "psm" else (suffix, prefix)
                    made.append(b"".join((*parts, before_middle, content[a:b])))
                plain = forms == "plain"
                lengths = [pa.array(x, pa.int64(), mask=plain) for x in (cuts[0], cuts[1] - cuts[0])]
                columns = [batch.column(0).slice(low, high - low), pa.array(n, pa.int64()), pa.array(forms, pa.string()), *lengths, pa.array(made, pa.binary()).view(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return source.mapInArrow(run, schema)


def original(form: Column, output: Column, sentinels: Sentinels = Sentinels()) -> Column:
    """The text that ``to_infill`` made ``output`` from."""
    parts = F.split(output, "|".join(rf"\Q{x}\E" for x in sentinels.all()))
    prefix, suffix = (F.when(form == "psm", parts[i]).otherwise(parts[3 - i]) for i in (1, 2))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, parts[3], suffix))
