"""Queries that run each operator on the full tables of a data directory and return a compact result per row."""

import os

from pyspark.sql import DataFrame, SparkSession

from tillfare.llm import bpe, language, pii, spans, toxicity, warc
from tillfare.llm.decontamination import find_contamination
from tillfare.llm.embedding_dedup import find_near_duplicate_vectors
from tillfare.llm.line_dedup import delete_repeated_blocks
from tillfare.llm.minhash import find_near_duplicates
from tillfare.llm.pii_examples import generate_template_examples
from tillfare.llm.secret_scan import PATTERN_KINDS, RANDOM_KIND, find_secrets
from tillfare.sources.scratch import new_scratch_path
from tillfare.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def _in_fold(fold: int, num_folds: int) -> str:
    return f"(crc32(CAST(doc_id AS string)) % {num_folds} = {fold})"


def _span_summary(kinds: tuple[str, ...], base_spans: str) -> list[str]:
    """Return SQL expressions that count and hash the pattern-matched ``base_spans`` and list all spans."""
    counts = [
        f"bigint(size(filter({base_spans}, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in kinds
    ]
    return [
        *counts,
        f"sha2({spans.format_spans(base_spans)}, 256) AS base_sha256",
        f"{spans.format_spans('spans')} AS spans",
    ]


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50k byte-level vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document: known patterns and tokens that pass the randomness tests."""
    secrets_df = find_secrets(read_table(spark, data_dir, "documents"))
    return secrets_df.selectExpr(
        "doc_id",
        *_span_summary(PATTERN_KINDS, f"filter(spans, s -> s.kind != '{RANDOM_KIND}')"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC to shared scratch space, then read back and verify every record.

    Duplicate payloads are stored as revisit records.
    """
    warc_dir = new_scratch_path(spark, "warc")
    warc.archive_pages(read_table(spark, data_dir, "pages"), warc_dir)
    columns = [
        "record_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    records_df = warc.read_warc(
        spark,
        warc_dir,
        columns,
        "record_type IN ('response', 'revisit')",
        verify_digests=True,
    )
    return records_df.selectExpr(
        f"{warc.parse_page_id('record_id')} AS page_id",
        "payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        f"{warc.parse_page_id('refers_to')} AS refers_to",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings within each label that are connected by a cosine similarity of at least 0.93."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93, label_col="label"
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the documents that are connected by a Jaccard similarity of at least 0.85 on three-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85
    ).drop("n_rows")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the primary language of every document, holding out a quarter of the labels for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 4)
    predictions_df = language.with_language(
        documents, language.train(documents.filter(f"NOT {is_held_out}"))
    )
    return predictions_df.selectExpr(
        "doc_id", f"{is_held_out} AS held_out", "lang_pred", "score", "lang_spans"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII in each document: strict pattern matches plus the spans that the boosted trees detect."""
    pii_df = pii.find_pii(
        read_table(spark, data_dir, "documents"),
        pii.train(generate_template_examples(spark)),
    )
    return pii_df.selectExpr(
        "doc_id",
        *_span_summary(
            ("email", "ip", "card", "phone"), "filter(spans, s -> s.certain)"
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, 5)
    model = toxicity.train(
        documents, read_table(spark, data_dir, "labels").filter(f"NOT {is_held_out}")
    )
    scored_df = toxicity.with_toxicity(documents, model)
    return scored_df.selectExpr(
        "doc_id",
        f"{is_held_out} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the blocks of lines that already appear in an earlier document."""
    deduplicated_df = delete_repeated_blocks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated_df.select("doc_id", "text", "n_lines_deleted", "source_ids")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram shared with a benchmark item."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and hash both the token ids and the decoded text."""
    vocabulary = load_default_vocabulary()
    return bpe.decode(
        bpe.encode(read_table(spark, data_dir, "documents"), vocabulary), vocabulary
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
