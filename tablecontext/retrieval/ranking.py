"""Top-k selection, rank fusion and ranking evaluation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecontext.operators.frames import top_per_group, union_all

DEFAULT_TOP_K = 5
FUSION_TOP_K = 100
RRF_RANK_CONSTANT = 60
SCORE_DECIMALS = 6
FUSED_SCORE_DECIMALS = 9


def get_top_hits(
    scored: DataFrame, hits: int = DEFAULT_TOP_K, decimals: int = SCORE_DECIMALS
) -> DataFrame:
    """Return the top rows per `question_id` with their `hit_rank`, ordered by `score`, then `id`.

    Scores are rounded for comparison, so floating-point summation order does not affect ranks.
    """
    rounded = scored.selectExpr(
        "*", f"CAST(rint(score * 1e{decimals}) AS bigint) AS _merit"
    )
    order = [F.desc("_merit"), F.asc("id")]
    return top_per_group(rounded, ["question_id"], order, hits, "hit_rank").drop(
        "_merit"
    )


def fuse_rankings(keyword_hits: DataFrame, vector_hits: DataFrame) -> DataFrame:
    """Return every hit from either ranking, with its rank and score in each and the fused `score`.

    Uses reciprocal rank fusion (Cormack, Clarke and Büttcher, 2009).
    """

    def prefix_columns(hits: DataFrame, prefix: str) -> DataFrame:
        selected = hits.select("question_id", "id", "hit_rank", "score")
        return selected.toDF("question_id", "id", f"{prefix}_rank", f"{prefix}_score")

    joined = prefix_columns(keyword_hits, "keyword").join(
        prefix_columns(vector_hits, "vector"), ["question_id", "id"], "full"
    )
    fused_score = reciprocal_rank(F.col("keyword_rank")) + reciprocal_rank(
        F.col("vector_rank")
    )
    return joined.withColumn("score", fused_score)


def reciprocal_rank(rank: Column) -> Column:
    """Return a rank's contribution to the fused score, or 0 if the rank is null."""
    return F.coalesce(1.0 / (rank + RRF_RANK_CONSTANT), F.lit(0.0))


def evaluate_rankings(
    rankings: Mapping[str, DataFrame], labels_df: DataFrame
) -> DataFrame:
    """Compute retrieval metrics for each named `ranking`, over questions with an `opened_id`.

    `first_rate` is the fraction of questions with that record ranked first, and `hit_rate` the
    fraction with it in the top `DEFAULT_TOP_K`. An unranked record counts as a miss.
    """
    ground_truth = labels_df.selectExpr("question_id", "opened_id AS id").dropna()
    ranks = union_all(
        ground_truth.join(hits, ["question_id", "id"], "left").withColumn(
            "ranking", F.lit(name)
        )
        for name, hits in rankings.items()
    )
    return ranks.groupBy("ranking").agg(
        F.count("*").alias("questions"),
        F.expr("count_if(hit_rank = 1) / count(*) AS first_rate"),
        F.expr(f"count_if(hit_rank <= {DEFAULT_TOP_K}) / count(*) AS hit_rate"),
        F.expr("avg(coalesce(1 / hit_rank, 0)) AS mean_reciprocal_rank"),
    )
