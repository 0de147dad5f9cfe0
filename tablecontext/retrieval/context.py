"""Enrich search hits with context for an agent: snippets, linked definitions and entity memories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecontext.functions.text import SNIPPET_CHARS, has_text, snippet
from tablecontext.operators.audits import is_dirty
from tablecontext.operators.corpus import DEFINITION_LAYER
from tablecontext.operators.frames import is_small, lookup_join
from tablecontext.scratch import materialize


def filter_general_questions(questions_df: DataFrame) -> DataFrame:
    """Return the questions that do not specify an entity `collection`."""
    return questions_df.filter(f"NOT {has_text('collection')}")


def lookup_entity_memories(
    memories_df: DataFrame, questions_df: DataFrame
) -> DataFrame:
    """Left join the questions that specify a `collection` to that collection's memory."""
    entity_questions_df = questions_df.filter(has_text("collection"))
    matched_df = memories_df.join(
        entity_questions_df.select("collection").distinct(), "collection", "left_semi"
    )
    matched_df = matched_df.select("collection", F.col("id").alias("memory_id"), "text")
    joined_df = lookup_join(entity_questions_df, matched_df, "collection", "left")
    return joined_df.withColumn("snippet", F.substring("text", 1, SNIPPET_CHARS))


def with_snippets(hits: DataFrame, items_df: DataFrame) -> DataFrame:
    """Add the matching item's `title`, `snippet` and `dirty` flag to each hit, joining on `id`."""
    hits = materialize(hits)
    hit_ids_df = hits.select("id").distinct()
    snippets_df = items_df.join(
        F.broadcast(hit_ids_df) if is_small(hits.select("id")) else hit_ids_df, "id"
    ).select(
        "id",
        F.coalesce("filename", "id").alias("title"),
        F.expr(snippet("text")).alias("snippet"),
        is_dirty(F.col("text")).alias("dirty"),
    )
    return lookup_join(hits, snippets_df, "id")


def with_context_ids(hits: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add `context_ids` to each hit: the destinations of its outgoing edges, in edge order."""
    dst_ids = F.sort_array(F.collect_list(F.struct("edge_no", "dst"))).getField("dst")
    adjacency_df = edges_df.groupBy(F.col("src").alias("id")).agg(
        dst_ids.alias("context_ids")
    )
    joined_df = lookup_join(hits, adjacency_df, "id", "left")
    return joined_df.withColumn("context_ids", F.coalesce("context_ids", F.array()))


def get_linked_definitions(hits: DataFrame, documents_df: DataFrame) -> DataFrame:
    """Return the definitions one hop from each question's hits, with their `text`.

    `best_hit_rank` and `hit_count` summarize the hits that link to a definition, and `is_hit`
    indicates whether the definition was also retrieved directly.
    """
    exploded_ids = F.posexplode(F.array_prepend("relations", F.col("id"))).alias(
        "step", "definition_id"
    )
    linking_hit_rank = F.when(F.col("step") > 0, F.col("hit_rank"))
    linked_df = (
        hits.join(documents_df.select("id", "relations"), "id")
        .select("question_id", "hit_rank", exploded_ids)
        .groupBy("question_id", "definition_id")
        .agg(
            F.min(linking_hit_rank).alias("best_hit_rank"),
            F.count(linking_hit_rank).cast("int").alias("hit_count"),
            F.bool_or(F.col("step") == 0).alias("is_hit"),
        )
        .filter(F.col("hit_count") > 0)
    )
    definitions_df = documents_df.filter(F.col("source_layer") == DEFINITION_LAYER)
    return linked_df.join(
        definitions_df.selectExpr("id AS definition_id", "text"), "definition_id"
    )
