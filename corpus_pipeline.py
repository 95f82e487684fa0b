"""Pipeline that turns raw documents into a shuffled, tokenized language model training corpus.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory. Its output is written
to the cluster's shared storage and read back as the input of the next stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from dipsift.llm.line_chunks import remove_repeated_chunks
from dipsift.llm.mixing import mix_sources, compute_source_rates
from dipsift.llm.near_duplicates import drop_near_duplicates
from dipsift.llm.quality import filter_by_quality, train_quality_model
from dipsift.llm.tables import write_shared_table, staging
from dipsift.llm.tokenization import load_tokenizer, tokenize
from dipsift.sources.tables import load_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in `sf_dir`.

    Null text is scored as an empty string, and duplicate rows get the same prediction.
    """
    train_docs, labels = (
        load_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_model(train_docs, labels)
    return filter_by_quality(docs.select(*DOCUMENT_COLUMNS), model)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks and drop documents that become blank as a result.

    Text that was already null or blank is unchanged. `n_chars` is recomputed for shortened text.
    """
    deduped_df = remove_repeated_chunks(docs.select(*DOCUMENT_COLUMNS))
    is_shortened = col("n_lines_removed") > 0
    n_chars = when(is_shortened, length("text")).otherwise(col("n_chars"))
    filtered_df = deduped_df.filter(~is_shortened | col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Near duplicates share 80% of their five-word shingles. Texts without words are never clustered.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents, weighting each source by the square root of its size.

    Null counts as its own source. Upsampled copies keep the original document's id.
    """
    return mix_sources(docs, compute_source_rates(docs)).select(*DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's full text with SentencePiece ids. Null or empty text yields no tokens."""
    tokenized_df = tokenize(docs, load_tokenizer())
    return tokenized_df.select("doc_id", "lang", "source", "n_tokens", "token_ids")


# Every stage ignores columns other than `DOCUMENT_COLUMNS` and returns no rows for empty input.
STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("sentencepiece", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the documents in `sf_dir`, retaining only the final stage's table."""
    *intermediate_stages, (last_name, last_stage) = STAGES
    docs = load_table(spark, sf_dir, "documents")
    with staging(spark, "corpus") as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return write_shared_table(last_stage(spark, docs, sf_dir), last_name)
