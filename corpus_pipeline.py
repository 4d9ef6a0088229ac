"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, data_dir) and processes the full output of the previous stage. All but
the last preserve their input columns. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from adloom.llm.corpus import read_table, tokenizer_path
from adloom.llm.language_id import filter_by_language, train_language_id
from adloom.llm.packing import build_packed_sequences
from adloom.llm.pii import redact_documents, train_span_model
from adloom.llm.quality import filter_by_quality, train_quality_rules
from adloom.llm.segments import ByteTokenizer
from adloom.llm.simhash import drop_near_duplicates
from adloom.storage.workspace import Workspace


def identify_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or does not confidently match a trained language."""
    return filter_by_language(docs, train_language_id(docs))


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose text is null, short, repetitive, or similar to examples labelled low quality."""
    return filter_by_quality(
        docs, train_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Identical rows are deduplicated."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. No rows are dropped, and null text stays null."""
    return redact_documents(docs, train_span_model(docs), length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' token IDs into sequences. Null text becomes a single separator token."""
    return build_packed_sequences(
        docs, ByteTokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    )


STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the sequences, each with a manifest of its document chunks.

    Each stage's result is written to '<output>/<stage name>' and read back, so the sequences end up in 'packing'.
    ``output`` defaults to a new workspace in the shared directory. Fails if a stage's directory already exists.
    """
    output = output or Workspace(spark).root
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, data_dir)
        result_df.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output}/{name}")
    return docs
