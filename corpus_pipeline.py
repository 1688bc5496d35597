"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the input schema,
and `n_chars` is recomputed whenever a stage modifies the text. Null and empty texts are dropped
in the first stage, and duplicate rows in the second. Text is never truncated, other columns
may be null or have any name, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tripmill.llm.decontamination import drop_contaminated
from tripmill.llm.packing import tokenize_and_split, pack_pieces
from tripmill.llm.quality_rules import apply_quality_rules
from tripmill.llm.queries import END_ID, read_table, tokenizer_file
from tripmill.llm.secret_scan import redact_secrets
from tripmill.llm.simhash import drop_near_duplicates
from tripmill.sources.scratch import IterationCheckpointer


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and drop short, repetitive and boilerplate-heavy documents."""
    return _recompute_n_chars(apply_quality_rules(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secret_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker without dropping any documents."""
    return _recompute_n_chars(redact_secrets(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids, their checksum, and its sequence position."""
    pieces = tokenize_and_split(docs.select("doc_id", "text"), tokenizer_file(), END_ID)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_redaction", secret_redaction),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing each result as Parquet.

    Each checkpoint is released once the next is written, so at most two exist at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs
