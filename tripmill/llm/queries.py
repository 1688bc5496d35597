"""Queries that run each operator with production settings on the full tables in a data directory.

The directory contains `documents`, `benchmark`, `pages` and `conversations` as Parquet. Texts,
spans and token ids are reduced to counts and digests so that results are small and easy to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tripmill.llm.chat import format_conversations
from tripmill.llm.decontamination import find_contamination
from tripmill.llm.language_model import train_language_model
from tripmill.llm.packing import tokenize_and_split, pack_pieces
from tripmill.llm.quality_classifier import train_quality_classifier
from tripmill.llm.quality_rules import MEASURES, evaluate_documents
from tripmill.llm.rows import utf8
from tripmill.llm.secret_scan import RANDOM_KIND, SECRET_PATTERNS, find_secrets
from tripmill.llm.sharding import assign_shards, write_shards
from tripmill.llm.simhash import near_duplicate_groups
from tripmill.llm.warc import Archive, payload_digest
from tripmill.operators.joins import join_group_summary
from tripmill.sources.scratch import materialize, create_scratch_directory

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
NUM_SHARDS = 16


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the tokenizer used for sequence packing. The directory defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its pattern-matched spans, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    counts = {
        kind: size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in (*SECRET_PATTERNS, RANDOM_KIND)
    }
    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(counts[kind] for kind in SECRET_PATTERNS),
        sha2(serialize_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("secrets")).alias("spans"),
        counts[RANDOM_KIND],
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model with one seventh of the documents held out, then score all documents."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    docs = _read_texts(spark, data_dir).withColumn("held_out", is_held_out)
    model = train_language_model(docs.filter(~col("held_out")))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read them back, and return the size and digest of each stored or referenced payload."""
    archive = Archive(spark, create_scratch_directory(spark, "archive").path)
    archive.write(read_table(spark, data_dir, "pages"))
    metrics = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": payload_digest(col("payload")),
    }
    records = materialize(
        archive.read(archive.index()).withColumns(metrics).drop("payload", "url")
    )
    payloads = (
        records.filter(col("record_type") == "response")
        .select("digest", *metrics)
        .distinct()
    )
    # The payload table grows with the archive, so use a salted join and never broadcast it.
    resolved = join_group_summary(
        records.drop(*metrics),
        payloads,
        ["digest"],
        spread_by=["page_id"],
        max_broadcast_rows=0,
    )
    return resolved.select("page_id", *metrics, "record_type", "refers_to")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicate_groups(_read_texts(spark, data_dir)).withColumn(
        "fingerprint", hex_fingerprint
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it is kept, and how much per-source boilerplate is removed."""
    evaluated = evaluate_documents(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    )
    removed_line_count = size("removed_lines").cast("long").alias("n_removed_lines")
    return evaluated.select(
        "doc_id", *MEASURES, "base_failed", "kept", removed_line_count, "words_left"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matched items."""
    matches = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    matched_word_count = aggregate(
        "passages",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return matches.select(
        "doc_id",
        "n_words",
        matched_word_count.alias("n_hit"),
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (size("passages") > 0).alias("contaminated"),
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversations that are not a prefix of another as ChatML, with their training character counts."""
    trained_chars = aggregate(
        "trained_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    formatted = format_conversations(read_table(spark, data_dir, "conversations"))
    return formatted.withColumn("trained_chars", trained_chars).drop("trained_spans")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's token id checksum and its position in a packed sequence."""
    pieces = tokenize_and_split(_read_texts(spark, data_dir), tokenizer_file(), END_ID)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shards whose row counts differ by at most one, and list the written rows.

    With bounded loads a row's shard depends on the other rows, so `grown_shard` (its shard on a larger ring) is null.
    """
    assigned = assign_shards(read_table(spark, data_dir, "documents"), NUM_SHARDS)
    return write_shards(
        assigned, f"{create_scratch_directory(spark, 'shards').path}/documents"
    ).select(
        "doc_id",
        (length(utf8()).cast("long") + 1).alias("size"),
        crc32(utf8()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and prediction from a classifier trained only on heuristic labels."""
    docs = _read_texts(spark, data_dir)
    return train_quality_classifier(docs).score(docs).drop("text")
