"""Size-limited stratified samples of labelled texts for training classifiers. No other module in this subpackage samples."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, create_map, expr, lit

from tillfare.functions.sql import quoted
from tillfare.llm.blocks import sanitize_text

MAX_CLASSES = 1_000


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    max_bytes: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[pa.Array, pa.Array]:
    """Collect the labels and full texts of at most ``max_examples`` documents totalling at most ``max_bytes``.

    Both limits are split equally across classes. Selection and order are hash-based, so they do not depend on
    partitioning. Texts are deduplicated within each class. Rows missing an id, a label or a text are dropped.
    """
    labels_df = labels.selectExpr(
        f"{quoted(id_col)} AS id", f"{quoted(label_col)} AS label"
    ).dropna()
    class_counts = labels_df.groupBy("label").count().take(MAX_CLASSES + 1)
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} different values")
    rows_per_class, bytes_per_class = (
        limit // max(len(class_counts), 1) for limit in (max_examples, max_bytes)
    )

    # Downsample first so that each window partition sorts only about twice its row quota, however large the class is.
    sample_rates = [
        lit(value)
        for label, count in class_counts
        for value in (label, (2 * rows_per_class + 20) / count)
    ]
    if sample_rates:
        uniform_hash = expr("shiftrightunsigned(xxhash64(id), 11) / pow(2, 53)")
        labels_df = labels_df.filter(
            uniform_hash < create_map(*sample_rates)[labels_df.label]
        )
    row_number = expr(
        "row_number() OVER (PARTITION BY label ORDER BY xxhash64(id), id)"
    )
    sampled_labels_df = labels_df.withColumn("place", row_number).filter(
        f"place <= {rows_per_class}"
    )

    texts_df = documents.select(
        col(quoted(id_col)).alias("id"), col(quoted(text_col)).alias("text")
    )
    examples_df = texts_df.join(broadcast(sampled_labels_df), "id").select(
        "label", sanitize_text("text").alias("text")
    )
    examples_df = examples_df.repartition("label").distinct()
    eligible_bytes = f"IF(octet_length(text) BETWEEN 1 AND {bytes_per_class}, octet_length(text), NULL)"
    cumulative_bytes = expr(
        f"sum({eligible_bytes}) OVER (PARTITION BY label ORDER BY xxhash64(text), text)"
    )
    sample = (
        examples_df.withColumn("used", cumulative_bytes)
        .filter(f"used <= {bytes_per_class} AND {eligible_bytes} IS NOT NULL")
        .toArrow()
    )
    sample = sample.sort_by([("label", "ascending"), ("used", "ascending")])
    return sample["label"].combine_chunks(), sample["text"].combine_chunks()
