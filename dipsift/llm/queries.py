"""Queries that apply each operator to a full table. Each takes `(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, lit, size

from dipsift.llm.embedding_duplicates import find_embedding_duplicates
from dipsift.llm.exact_duplicates import find_exact_duplicates
from dipsift.llm.html_text import extract_main_text
from dipsift.llm.language import identify_language, train_language_model
from dipsift.llm.line_chunks import remove_repeated_chunks
from dipsift.llm.mixing import mix_sources, compute_source_rates
from dipsift.llm.near_duplicates import JaccardSearchConfig, find_near_duplicates
from dipsift.llm.quality import MIN_SCORE, score_quality, train_quality_model
from dipsift.llm.sharding import shard_documents, write_shards
from dipsift.llm.tables import text_size, with_struct_fields
from dipsift.llm.tokenization import load_tokenizer, round_trip
from dipsift.sources.folders import new_scratch_path
from dipsift.sources.tables import load_table

N_SHARDS = 16


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece and check whether decoding restores its text."""
    result_struct = round_trip(col("text"), load_tokenizer())
    encoded_df = with_struct_fields(_load_documents(spark, data_dir), result_struct)
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    return encoded_df.select("doc_id", n_tokens, "token_ids", "round_trip")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with Jaccard similarity >= 0.8 on four-word shingles."""
    return find_near_duplicates(
        _load_documents(spark, data_dir), JaccardSearchConfig(shingle_words=4)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with a 25% holdout and score every document."""
    docs = _load_documents(spark, data_dir)
    model = train_quality_model(
        docs, load_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    return score_quality(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with a 25% holdout and return each document's nearest language and cosine similarity.

    `rejected` flags predictions whose similarity is too low to be reliable.
    """
    docs = _load_documents(spark, data_dir)
    return identify_language(
        docs, train_language_model(docs.filter(~_is_held_out()))
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("nearest_language").alias("lang_pred"),
        col("similarity").alias("score"),
        (col("language") != col("nearest_language")).alias("rejected"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by whitespace-normalized text and flag the one to keep in each group."""
    return find_exact_duplicates(_load_documents(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated chunks of lines from the documents, keeping the first occurrence."""
    cleaned_df = remove_repeated_chunks(_load_documents(spark, data_dir))
    return cleaned_df.select("doc_id", "text", "n_lines_removed")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbor count and duplicate group at cosine similarity >= 0.9."""
    return find_embedding_duplicates(load_table(spark, data_dir, "embeddings")).groups


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, with its length in code points."""
    extracted_df = extract_main_text(load_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", expr("bigint(length(text)) AS n_chars")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample into a shuffled corpus of the same size, weighting each source by sqrt(size)."""
    docs = _load_documents(spark, data_dir)
    return mix_sources(docs, compute_source_rates(docs))


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shards balanced by byte size and read back each document's shard and slot.

    `grown_shard` is always null because balancing by bytes does not determine where a row would go
    if another shard were added.
    """
    sharded_df = shard_documents(_load_documents(spark, data_dir), N_SHARDS)
    return write_shards(sharded_df, new_scratch_path(spark, "shards")).select(
        "doc_id",
        text_size(col("text")).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
