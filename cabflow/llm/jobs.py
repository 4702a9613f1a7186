"""Ready-made jobs over a folder of corpus tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import alignment, contamination, infill, lines, lm, mixing, ngram_join, pages, paragraphs, pii, quality, suffixes, toxicity, warc
from cabflow.session import new_run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the latest policy's verdict for every document."""
    rules = quality.default_rules()
    base, latest = quality.POLICIES[0], quality.POLICIES[-1]
    docs = _table(spark, folder, "documents")
    wording = toxicity.learn(docs, _table(spark, folder, "labels"))
    ledger = quality.add_failures(quality.measure(docs, wording=wording), rules)
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes(base, rules)).alias("base_failed"), quality.passes(latest, rules).alias("kept"), "failures",
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word runs."""
    return ngram_join.similar_groups(_table(spark, folder, "documents"), size=3, threshold=ngram_join.Threshold(90))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a benchmark passage, and the benchmark items found."""
    found = contamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    n_hit = F.expr("aggregate(spans, 0L, (n, span) -> n + span.stop - span.start)")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "longest",
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier ones have."""
    return suffixes.without_repeats(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that repeat or nearly repeat earlier ones, with the place of the one to keep."""
    return paragraphs.repeated_passages(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return pages.extract(_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and positions of pattern matches, and all spans found."""
    found = pii.find(_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(kind) for kind in ("email", "ip", "card", "phone")),
        F.sha2(listed("pattern_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under models that learn from six sevenths of the documents."""
    return lm.score_texts(_table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page into WARC archives in the shared work folder and read the captures back."""
    path = new_run_dir(spark, "warc")
    warc.write_archives(_table(spark, folder, "pages"), path)
    captures = warc.captures(warc.read_records(spark, path, payloads=False))
    return captures.select(
        warc.page_id("metadata").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), warc.page_id("refers_to").alias("refers_to"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mix that raises the share of small sources."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "n_chars")
    return mixing.mix(docs, size=F.col("n_chars"))


def infill_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle examples of every document, and the texts rebuilt from them, by their hashes."""
    made = infill.to_infill(_table(spark, folder, "documents"))
    rebuilt = infill.original(F.col("form"), F.col("output"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(rebuilt, 256).alias("restored_sha256"),
    )


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that at least three documents share."""
    docs = _table(spark, folder, "documents")
    index = lines.LineIndex(spark, new_run_dir(spark, "lines"))
    index.add(docs)
    return index.clean(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary align in every document, and how common the links are."""
    return alignment.score_links(_table(spark, folder, "documents"))
