"""Predefined jobs over a directory of corpus tables, each a function of ``(spark, data_dir)``.

====================  ========================================
``documents``         ``doc_id``, ``text``, ``source``
``labels``            ``doc_id``, ``quality``, ``toxic``
``embeddings``        ``vec_id``, ``embedding``, ``label``
``pages``             ``page_id``, ``url``, ``html``
====================  ========================================

Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealwake.llm.exact_duplicates import group_exact_duplicates
from dealwake.llm.mixing import compute_balanced_weights, schedule_documents, text_size
from dealwake.llm.near_duplicates import group_near_duplicates
from dealwake.llm.packing import CONTEXT_LENGTH, pack_documents
from dealwake.llm.personal_data import BOOTSTRAPPED_ENTITY_TYPE, find_personal_data
from dealwake.llm.quality import fit_rule_ensemble
from dealwake.llm.seed_entities import SEED_ENTITY_TYPES
from dealwake.llm.similar_vectors import group_similar_vectors
from dealwake.llm.style_tree import extract_main_text
from dealwake.llm.texts import text_bytes, use_small_batches
from dealwake.llm.token_counts import count_tokens
from dealwake.llm.token_ids import tokenize
from dealwake.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, fit_toxicity
from dealwake.sources.tables import table_path
from dealwake.workspace import materialize

COUNTING_TOKENIZER = "word_bpe_49k.json"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 1

# Label column -> (number of folds, fold held out of training).
_FOLDS = {"quality": (3, 1), "toxic": (4, 2)}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table and configure the session to use small batches for its large rows."""
    use_small_batches(spark)
    return spark.read.parquet(table_path(data_dir, table_name))


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out of training."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    ensemble = fit_rule_ensemble(
        documents_df, _read_training_labels(spark, data_dir, "quality")
    )
    return ensemble.score(documents_df).select(*_prediction_columns("quality", 0.5))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity tagger on the labelled documents, excluding the held-out fold."""
    return fit_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir, "toxic"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, its toxic spans and whether it was held out of training."""
    tagged_df = toxicity_model(spark, data_dir).tag(
        read_corpus_table(spark, data_dir, "documents")
    )
    spans = _format_spans("spans", "start", "end").alias("spans")
    return tagged_df.select(
        *_prediction_columns("toxic", TOXICITY_THRESHOLD), "toxic_tokens", spans
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's seed entity counts, a digest of its seed spans, and all seed and bootstrapped spans."""
    spans_df = find_personal_data(read_corpus_table(spark, data_dir, "documents")).spans
    count_cols = [
        F.expr(
            f"bigint(size(filter(spans, span -> span.kind = '{entity_type}'))) AS n_{entity_type}"
        )
        for entity_type in SEED_ENTITY_TYPES
    ]
    seed_spans = F.filter(
        "spans", lambda span: span["kind"] != BOOTSTRAPPED_ENTITY_TYPE
    )
    fields = ("kind", "start", "end")
    digest = F.sha2(_format_spans(seed_spans, *fields), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id", *count_cols, digest, _format_spans("spans", *fields).alias("spans")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    counts_df = count_tokens(
        documents_df, tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    n_bytes = F.length(text_bytes()).cast("bigint").alias("n_bytes")
    return counts_df.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_LENGTH).alias("over_limit"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the size of its exact-duplicate group and the id of the document to keep."""
    return group_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and connected component within its label, at cosine similarity >= 0.98."""
    return group_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"), 0.98)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page and add its length in code points."""
    texts_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", F.length("text").cast("bigint"))


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule documents into a data mix that balances sources as evenly as possible while keeping 80% of the text."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    sizes_df = materialize(
        documents_df.select("doc_id", "source", text_size().alias("size"))
    )
    size_col = F.col("size")
    return schedule_documents(
        sizes_df, compute_balanced_weights(sizes_df, size=size_col), size=size_col
    )


def training_pieces(
    documents_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack documents for training, returning each chunk with its token ids and their checksum."""
    use_small_batches(documents_df.sparkSession)
    tokenized_df = tokenize(
        documents_df, tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir), EOS_TOKEN_ID
    )
    return pack_documents(tokenized_df).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    return training_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using three-word shingles at Jaccard similarity >= 0.85."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), width=3, similarity=0.85
    )


def _is_held_out(label_col: str) -> Column:
    num_folds, held_out_fold = _FOLDS[label_col]
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(
        held_out_fold
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels_df = read_corpus_table(spark, data_dir, "labels")
    return labels_df.where(~_is_held_out(label_col)).select(
        "doc_id", F.col(label_col).alias("label")
    )


def _prediction_columns(label_col: str, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        _is_held_out(label_col).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def _format_spans(spans: Column | str, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's fields with colons."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        ),
        ",",
    )
