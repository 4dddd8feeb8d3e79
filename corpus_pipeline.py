"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet under
``spark.checkpoint.dir`` and read back, so losing an executor never recomputes an earlier stage. A stage's
temporary files are deleted once its result is written.

Every stage except the last preserves its input columns, regardless of their names. Null text is treated as empty,
and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealwake.llm.exact_duplicates import drop_exact_duplicates
from dealwake.llm.mixing import compute_balanced_weights, mix_documents
from dealwake.llm.near_duplicates import drop_near_duplicates
from dealwake.llm.queries import read_corpus_table, toxicity_model, training_pieces
from dealwake.workspace import scratch_path, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``. Empty documents are kept."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping a single row with the highest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Rows with no words or a null id are kept."""
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources using the most balanced weights that retain 80% of the text, and drop the rest.

    Rows with a null source are treated as a separate source. No row is oversampled.
    """
    return mix_documents(docs, compute_balanced_weights(docs, coverage=0.8))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, returning the pieces with their token ids. Empty text yields one token."""
    return training_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint_path = scratch_path(spark, name)
        with scratch_scope(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(checkpoint_path)
        docs = spark.read.schema(result_df.schema).parquet(checkpoint_path)
    return docs
