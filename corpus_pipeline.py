"""Turn raw documents into training tokens: filter toxic text, deduplicate, decontaminate, tokenise.

Each stage consumes the full output of the previous one. Its result is materialised as Parquet in the cluster's shared
directory, so losing an executor recomputes at most one stage. All stages except the last preserve the input
columns, including extra ones, and stages that modify the text update ``n_chars``.

Null and empty texts pass through every stage and produce no tokens. Rows with a null id are filtered and cleaned, but
not deduplicated. Duplicate rows are reduced to one. Texts are never truncated, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillfare.llm import bpe, toxicity
from tillfare.llm.decontamination import remove_contamination
from tillfare.llm.line_dedup import drop_repeated_blocks
from tillfare.llm.minhash import drop_near_duplicates
from tillfare.llm.queries import load_default_vocabulary
from tillfare.sources.scratch import Workspace, materialize
from tillfare.sources.tables import read_table


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the ``labels`` table and drop documents with a toxicity probability above 0.5."""
    return toxicity.drop_toxic(
        docs, toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and drop documents that become empty."""
    return _refresh_char_count(drop_repeated_blocks(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (similarity threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that match the ``benchmark`` table, and drop fully contaminated documents."""
    return _refresh_char_count(
        remove_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count and decoded text."""
    vocabulary = load_default_vocabulary()
    decoded = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    return decoded.selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "string(decoded) AS text",
    )


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Only the final stage's output remains in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.materialize(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
