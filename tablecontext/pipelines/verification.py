"""Smoke test a completed migration by running probe queries and reporting their results."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecontext.functions.naming import entity_collection
from tablecontext.functions.sql import literal
from tablecontext.operators.corpus import Corpus
from tablecontext.operators.frames import union_all
from tablecontext.options import DEFAULT_OPTIONS, Options
from tablecontext.plans.catalog import MIGRATION_ORDER
from tablecontext.plans.table import MEMORY
from tablecontext.retrieval.context import filter_general_questions, with_snippets
from tablecontext.retrieval.keyword import keyword_search
from tablecontext.scratch import materialize

MAX_HITS_SHOWN = 3

# Builds, from a `describe_tables` row, a question that the table's definition should answer.
RELATION_QUESTION_SQL = """concat(
    'How does ', qualified_name, ' relate to ',
    IF(size(related_tables) > 0, array_join(related_tables, ' and '), 'other tables'), '?')"""


def build_schema_probes(
    descriptions: DataFrame, options: Options = DEFAULT_OPTIONS, entity_key: str = "1"
) -> DataFrame:
    """Build up to two probes per schema: `schema_name`, `probe`, `rel_id`, `question`, `collection`.

    The relation probe targets the first table with a foreign key, falling back to the first table.
    The memory probe targets the entity `entity_key` of the first memory table, unless memories
    are disabled in the options.
    """
    key_literal = literal(entity_key)
    sort_keys = ", ".join(MIGRATION_ORDER)
    relation_probe = f"""struct('relation' AS probe, rel_id, {RELATION_QUESTION_SQL} AS question,
                          {literal(None)} AS collection)"""
    memory_probe = f"""struct('memory' AS probe, rel_id,
                        concat('What do we know about ', entity, ' ', {key_literal}, '?') AS question,
                        {entity_collection("table_name", key_literal)} AS collection)"""
    schema_probes = descriptions.groupBy("schema_name").agg(
        F.expr(
            f"min_by({relation_probe}, struct(size(outgoing) = 0, {sort_keys})) AS relation"
        ),
        F.expr(
            f"min_by({memory_probe}, IF(layer = '{MEMORY}', struct({sort_keys}), NULL)) AS memory"
        ),
    )
    probe_columns = "relation, memory" if options.emit_memories else "relation"
    return schema_probes.selectExpr(
        "schema_name", f"inline(array_compact(array({probe_columns})))"
    )


def run_probes(
    corpus: Corpus,
    probes: DataFrame,
    search: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Run the probes and return each one's top hits with its `hits` and `dirty_hits` counts.

    A probe with no hits yields a single row with `hit_rank` 0.

    Args:
        search: Ranks documents for each question, as `hybrid_search` does for an indexed store.
            Defaults to keyword search over the corpus, which needs no index.
    """
    search = search or partial(keyword_search, corpus.documents)
    questions = materialize(
        probes.withColumn("question_id", F.concat_ws(" ", "probe", "schema_name"))
    )
    document_hits = search(filter_general_questions(questions)).select(
        "question_id", "id", "hit_rank"
    )
    memory_hits = questions.join(corpus.memories, "collection").select(
        "question_id", "id", F.lit(1).alias("hit_rank")
    )
    probe_window = Window.partitionBy("question_id")
    top_hits = (
        with_snippets(document_hits.unionByName(memory_hits), corpus.items())
        .withColumn("hits", F.count("*").over(probe_window).cast("int"))
        .withColumn("dirty_hits", F.count_if("dirty").over(probe_window).cast("int"))
        .filter(F.col("hit_rank") <= MAX_HITS_SHOWN)
    )
    results = questions.join(top_hits, "question_id", "left").drop(
        "question_id", "dirty"
    )
    return results.fillna(0, ["hit_rank", "hits", "dirty_hits"])


def count_stored_rows(corpus: Corpus) -> DataFrame:
    """Return the `row_count` of each `stored_table`."""
    tables = {
        "documents": corpus.documents,
        "memories": corpus.memories,
        "edges": corpus.edges,
    }
    return union_all(
        df.agg(F.lit(name).alias("stored_table"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
