"""Exact BM25 top-k search over a stored index that skips most postings.

Documents are numbered in id order and split into ranges called zones. A block holds the postings
of one term in one zone, along with their maximum score. The sum of these maxima is an upper bound
on the score of any document in the zone, so zones that cannot beat a question's current top hits
are skipped. This is block-max pruning (Ding and Suel, 2011; Mallia, Suel and Tonellotto, 2024).
Terms too common to produce a hit are non-essential, as in MaxScore (Turtle and Flood, 1995).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecontext.operators.frames import (
    broadcast_if_small,
    lookup_join,
    filter_by_keys,
    top_per_group,
    union_all,
)
from tablecontext.operators.ordering import ORDINAL, number_rows
from tablecontext.retrieval.kernels import BM25_B, BM25_K1
from tablecontext.retrieval.keyword import KeywordIndex, extract_query_terms
from tablecontext.retrieval.ranking import DEFAULT_TOP_K, SCORE_DECIMALS, get_top_hits
from tablecontext.scratch import materialize

DOCUMENTS_PER_ZONE = 16

# Larger than a score's floating-point error, but smaller than the precision used for ranking.
_SCORE_TOLERANCE = 1e-9
_ZONE_KEY = ["question_id", "zone"]


@dataclass(frozen=True)
class PrunedSearchResult:
    """The same `hits` as `KeywordIndex.search`, plus one row of search statistics in `effort`.

    `effort` counts the `blocks` and `postings` of each question's terms, and how many were scored.
    """

    hits: DataFrame
    effort: DataFrame


@dataclass(frozen=True)
class BlockIndex:
    """A block-max index: each document's `number` and `id`, and blocks sorted by `term` and `zone`.

    Each block has a `block_no`, a `size`, a maximum impact (`best`) and its `postings`. Postings
    are stored in a separate column so that the bounds can be read without them. An impact is a
    BM25 term score before IDF weighting.
    """

    documents: DataFrame
    blocks: DataFrame

    @classmethod
    def build(
        cls, index: KeywordIndex, path: str, zone_size: int = DOCUMENTS_PER_ZONE
    ) -> BlockIndex:
        """Write the keyword index of a single corpus as blocks, shuffling its postings once.

        Range partitioning by term and zone spreads even the most frequent term across many tasks.
        """
        numbered_df = number_rows(index.lengths(), ["id"]).rows
        doc_numbers_df = numbered_df.selectExpr(f"{ORDINAL} - 1 AS number", "id")
        doc_numbers_df.write.parquet(f"{path}/documents")
        (mean_length,) = numbered_df.selectExpr("coalesce(avg(length), 1D)").first()
        length_norm = BM25_K1 * (1 - BM25_B + BM25_B * F.col("length") / mean_length)
        impact = (
            (BM25_K1 + 1) * F.col("occurrences") / (F.col("occurrences") + length_norm)
        )
        blocks_df = (
            index.postings()
            .join(broadcast_if_small(doc_numbers_df), "id")
            .withColumns({"zone": F.expr(f"number div {zone_size}"), "impact": impact})
            .select("term", "zone", "number", "impact")
            .repartitionByRange("term", "zone")
            .groupBy("term", "zone")
            .agg(
                F.count("*").alias("size"),
                F.max("impact").alias("best"),
                F.collect_list(F.struct("number", "impact")).alias("postings"),
            )
            .sortWithinPartitions("term", "zone")
        )
        blocks_df = blocks_df.withColumn("block_no", F.monotonically_increasing_id())
        blocks_df.write.parquet(f"{path}/blocks")
        return cls.load(doc_numbers_df.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BlockIndex:
        return cls(
            spark.read.parquet(f"{path}/documents"),
            spark.read.parquet(f"{path}/blocks"),
        )

    def search(
        self, questions_df: DataFrame, hits: int = DEFAULT_TOP_K
    ) -> PrunedSearchResult:
        """Score each question's highest-bound zones, then any that could still improve its top-k."""
        query_terms_df = extract_query_terms(questions_df).drop("corpus")
        blocks_df = filter_by_keys(self.blocks, query_terms_df.select("term"))
        bounds_df = materialize(blocks_df.drop("postings"))
        weighted_terms_df = materialize(
            _weight_query_terms(query_terms_df, bounds_df, self.documents.count(), hits)
        )
        zones_df = materialize(_find_candidate_zones(weighted_terms_df, bounds_df))

        top_zones_df = top_per_group(
            zones_df, ["question_id"], [F.desc("ceiling"), "zone"], hits, "turn"
        )
        first_pass_df = materialize(top_zones_df.drop("turn"))
        initial_hits_df = materialize(
            get_top_hits(_score_zones(first_pass_df, blocks_df), hits)
        )
        second_pass_df = materialize(
            _filter_competitive_zones(
                zones_df.join(first_pass_df, _ZONE_KEY, "left_anti"),
                initial_hits_df,
                hits,
            )
        )
        final_hits_df = get_top_hits(
            initial_hits_df.drop("hit_rank").unionByName(
                _score_zones(second_pass_df, blocks_df)
            ),
            hits,
        )

        joined_df = self.documents.join(
            final_hits_df.withColumnRenamed("id", "number"), "number"
        )
        result_df = joined_df.select("question_id", "id", "score", "hit_rank")
        return PrunedSearchResult(
            result_df,
            _compute_search_stats(
                weighted_terms_df, first_pass_df.unionByName(second_pass_df)
            ),
        )


def _weight_query_terms(
    query_terms_df: DataFrame, bounds_df: DataFrame, num_documents: int, hits: int
) -> DataFrame:
    """Return each question's terms with their IDF (`rarity`) and an `is_essential` flag.

    A term's top-k blocks give a lower bound on the k-th best score. Terms whose combined maximum
    scores fall below this threshold are non-essential: every hit must contain an essential term.
    """
    idf_expr = (
        f"ln(1 + ({num_documents} - sum(size) + 0.5D) / (sum(size) + 0.5D)) AS rarity"
    )
    term_stats_df = bounds_df.groupBy("term").agg(
        F.expr(idf_expr), F.max("best").alias("best")
    )
    top_blocks_df = top_per_group(bounds_df, ["term"], [F.desc("best")], hits, "place")
    kth_impact_df = top_blocks_df.filter(f"place = {hits}").selectExpr(
        "term", "best AS assured"
    )
    query_stats_df = lookup_join(
        query_terms_df, term_stats_df.join(kth_impact_df, "term", "left"), "term"
    )
    question_window = Window.partitionBy("question_id")
    max_score = F.expr("rarity * best")
    threshold = (
        F.expr("max(coalesce(rarity * assured, 0))").over(question_window)
        - 2 * 10**-SCORE_DECIMALS
    )
    is_essential = (
        F.sum(max_score).over(question_window.orderBy(max_score, "term")) >= threshold
    )
    totals_df = bounds_df.groupBy("term").agg(F.count("*"), F.sum("size"))
    totals_df = totals_df.toDF("term", "blocks", "postings")
    weighted_terms_df = query_stats_df.select(
        "question_id", "term", "rarity", is_essential.alias("is_essential")
    )
    return lookup_join(weighted_terms_df, totals_df, "term")


def _find_candidate_zones(
    weighted_terms_df: DataFrame, bounds_df: DataFrame
) -> DataFrame:
    """Return, per question, the zones that contain an essential term.

    `ceiling` is the zone's score upper bound, and `needs` lists the blocks required to score it.
    """
    essential_terms_df = broadcast_if_small(
        weighted_terms_df.filter("is_essential").select("question_id", "term")
    )
    terms_df = broadcast_if_small(
        weighted_terms_df.select("question_id", "term", "rarity")
    )
    return (
        bounds_df.join(essential_terms_df, "term")
        .select(*_ZONE_KEY)
        .distinct()
        .join(terms_df, "question_id")
        .join(bounds_df, ["term", "zone"])
        .groupBy(*_ZONE_KEY)
        .agg(
            F.expr(f"sum(rarity * best) + {_SCORE_TOLERANCE} AS ceiling"),
            F.expr("collect_list(struct(block_no, size, rarity)) AS needs"),
        )
    )


def _score_zones(zones_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Compute exact document scores within the zones, using the document number as `id`."""
    required_blocks_df = broadcast_if_small(
        zones_df.selectExpr("question_id", "inline(needs)").drop("size")
    )
    matched_blocks_df = filter_by_keys(
        blocks_df, required_blocks_df.select("block_no")
    ).join(required_blocks_df, "block_no")
    return (
        matched_blocks_df.selectExpr(*_ZONE_KEY, "rarity", "inline_outer(postings)")
        .groupBy(*_ZONE_KEY, F.col("number").alias("id"))
        .agg(F.expr("sum(rarity * impact) AS score"))
    )


def _filter_competitive_zones(
    zones_df: DataFrame, top_hits_df: DataFrame, hits: int
) -> DataFrame:
    """Keep the zones that could outscore a question's k-th hit, or tie and win the tie-break."""
    kth_hit_df = top_hits_df.filter(f"hit_rank = {hits}").selectExpr(
        "question_id", "struct(*) AS last"
    )
    upper_bound, threshold = (
        f"rint({score} * 1e{SCORE_DECIMALS})" for score in ("ceiling", "last.score")
    )
    is_competitive = f"last IS NULL OR {upper_bound} > {threshold} OR {upper_bound} = {threshold} AND zone < last.zone"
    return (
        zones_df.join(broadcast_if_small(kth_hit_df), "question_id", "left")
        .filter(is_competitive)
        .drop("last")
    )


def _compute_search_stats(
    weighted_terms_df: DataFrame, scored_zones_df: DataFrame
) -> DataFrame:
    scored_df = scored_zones_df.selectExpr(
        "1L AS blocks_scored", "explode(needs.size) AS postings_scored"
    )
    counts_df = union_all([weighted_terms_df.select("blocks", "postings"), scored_df])
    return counts_df.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in counts_df.columns)
    )
