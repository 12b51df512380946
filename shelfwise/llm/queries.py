"""The corpus operators applied to stored tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    chat,
    decontaminate,
    divergence,
    lexical,
    line_dedup,
    mixing,
    ngram,
    personal,
    quality,
    sharding,
    simhash,
    substrings,
    warc,
)
from shelfwise.llm.common import saved


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard among 40, its slot there and its shard among 41."""
    return sharding.assign_shards(_table(spark, tables_dir, "documents"), shards=40)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has and loses, and the digest of what stays."""
    kept = line_dedup.drop_repeated_lines(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of every conversation's turns and loss text, read back from its format."""
    # Stored first, so that every later read sees rows numbered alike.
    done = chat.format_branches(saved(chat.linear_messages(turns), "messages"))
    read = done.select("tree", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                       chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def host_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measures and whether its own rules and its host's let it stay."""
    return quality.quality_report(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "host_rejected")


def weighted_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a mix with equal weights, up to two epochs, and their leaves."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", "lang", "source", mixing.word_count(F.col("text")).alias("n_words"),
        mixing.text_domain().alias("domain"))
    mixed = mixing.mix(docs, {n: n for n in ("domain", "lang", "source")}, "n_words",
                       total_share=0.8, weights={"domain": {"prose": 9, "table": 1}}, max_epochs=2)
    return mixed.select("doc.doc_id", "domain", "lang", "source", "n_tokens", "epoch")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                        "component_id")


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items each document holds, and with how many edits."""
    return decontaminate.benchmark_leaks(_table(spark, tables_dir, "documents"),
                                         _table(spark, tables_dir, "benchmark"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability under a trigram model of nine tenths of them."""
    return ngram.score_documents(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document repeat earlier text, and the digest of the rest."""
    kept = substrings.drop_repeated_strings(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    found = personal.personal_data(_table(spark, tables_dir, "documents"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal.KINDS),
                        F.sha2(text(F.col("base")), 256).alias("base_sha256"),
                        text(F.concat("base", "learned")).alias("spans"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical.best_documents(_table(spark, tables_dir, "documents"),
                                  _table(spark, tables_dir, "benchmark"), k=20)


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's terms are from other sources' of its language, and its typical terms."""
    return divergence.source_divergence(_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives and read back: size, digest and what they repeat."""
    records = warc.read_archives(warc.write_archives(_table(spark, tables_dir, "pages")))
    return records.select(
        warc.page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_of("refers_to").alias("refers_to"), "intact")
