"""Build training sequences from raw documents: filter, deduplicate, mix and tokenise.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage.
`sf_dir` is the input table directory. All stages except the last preserve the input columns,
including extra ones, and empty input produces empty output. See the individual operators for how
they handle nulls, ties and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontext.llm.jobs import (
    SOURCE_WEIGHTS,
    train_quality_rules,
    load_piece_vocabulary,
    read_table,
)
from tablecontext.llm.mixing import (
    MAX_EPOCHS,
    apply_mix,
    assign_cyclic_weights,
    plan_mix,
)
from tablecontext.llm.quality_rules import drop_low_quality
from tablecontext.llm.segmentation import sample_segmentations
from tablecontext.llm.simhash import drop_near_duplicates
from tablecontext.llm.steps import unique_column_name, working_tables
from tablecontext.llm.substrings import remove_repeated_spans


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, very short, repetitive or mostly boilerplate."""
    return drop_low_quality(docs, train_quality_rules(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each long passage only in its first document, and drop documents emptied as a result.

    `n_chars` is recomputed for documents whose text changes.
    """
    removed_count_col = unique_column_name(docs, "n_removed")
    deduped_df = remove_repeated_spans(docs, count_as=removed_count_col)
    is_unchanged = F.col(removed_count_col) == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return (
        deduped_df.filter(is_unchanged | (F.col("text") != ""))
        .withColumn("n_chars", n_chars)
        .drop(removed_count_col)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source has its target share of the word count."""
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as a sequence of token IDs, segmenting upsampled copies differently.

    Segmentations are reused when a row has more than `MAX_EPOCHS` copies, or when its text is too
    short to have enough distinct segmentations.
    """
    copy_counts_df = docs.groupBy("doc_id", "text").count()
    batches_df = copy_counts_df.selectExpr(
        "*", f"explode(sequence(count, 1, -{MAX_EPOCHS})) AS remaining"
    )
    num_samples = F.least("remaining", F.lit(MAX_EPOCHS))
    return sample_segmentations(
        batches_df, load_piece_vocabulary(), num_samples, fill=True
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with working_tables(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
