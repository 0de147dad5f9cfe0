"""Jobs that run retrieval over a migrated corpus and build its search indexes."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontext.concurrency import run_concurrently
from tablecontext.jobs import shop
from tablecontext.jobs.catalog import warehouse_shapes
from tablecontext.jobs.outputs import next_output_path, open_output_store, save_output
from tablecontext.jobs.shop import (
    build_shop_migration,
    read_shop_rows,
    shop_table,
    load_shop_tables,
)
from tablecontext.operators.corpus import Corpus
from tablecontext.operators.definitions import definition_markdown
from tablecontext.operators.documents import table_documents
from tablecontext.operators.frames import broadcast_if_small, union_all
from tablecontext.operators.memories import table_memories
from tablecontext.operators.navigation import record_homes
from tablecontext.operators.render import extract_all_links, render, row_label
from tablecontext.operators.timelines import (
    explode_documents_by_day,
    build_entity_timelines,
)
from tablecontext.pipelines import verification
from tablecontext.plans.describe import describe_tables
from tablecontext.retrieval import context, learning, pagerank
from tablecontext.retrieval.keyword import KeywordIndex, keyword_search
from tablecontext.retrieval.latent import latent_search
from tablecontext.retrieval.ranking import (
    FUSED_SCORE_DECIMALS,
    FUSION_TOP_K,
    get_top_hits,
    fuse_rankings,
    evaluate_rankings,
)
from tablecontext.retrieval.stored import (
    hybrid_candidates,
    index_blocks,
    index_spellings,
    index_store,
    refresh_keyword_index,
    stored_keyword_index,
)
from tablecontext.retrieval.vector_index import VectorIndex
from tablecontext.retrieval.vectors import vector_search
from tablecontext.scratch import materialize
from tablecontext.sinks.store import ContextStore


def term_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a keyword index of all documents and return per-term statistics."""
    documents = build_shop_migration(spark, data_dir).documents()
    index = KeywordIndex.build(
        documents, next_output_path(spark, output, "keyword_index")
    )
    return index.vocabulary().drop("corpus")


def retrieve_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five documents for each general question by keyword search."""
    _, hits = _search_shop_documents(spark, data_dir)
    return hits.select("question_id", "hit_rank", "id", "score")


def retrieve_top_k_pruned(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the same hits as `retrieve_top_k` from a stored index, using block pruning.

    Also saves the total and scored counts of blocks and postings for the query terms.
    """
    store = _build_indexed_store(spark, data_dir, output)
    result = index_blocks(store).search(_load_questions(spark, data_dir))
    save_output(result.effort, output, "search_effort")
    return result.hits.select("question_id", "hit_rank", "id", "score")


def retrieve_corrected_questions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Spell-correct the questions against the stored corpus vocabulary, then run keyword search.

    Also saves the term replacements and the hit rates for clicked products, with and without
    correction.
    """
    store = _build_indexed_store(spark, data_dir, output)
    questions = _load_questions(spark, data_dir)
    spellcheck = index_spellings(store).correct(questions)
    index = stored_keyword_index(store)
    save_output(spellcheck.replacements, output, "replaced_terms")
    corrected = materialize(spellcheck.questions)
    changed_ids = corrected.filter("corrections > 0").select("question_id")
    misspelled = questions.join(changed_ids, "question_id", "left_semi")
    hits, misspelled_hits = index.search_each([corrected, misspelled])
    baseline_hits = hits.join(changed_ids, "question_id", "left_anti").unionByName(
        misspelled_hits
    )
    clicks = _find_clicked_documents(spark, data_dir, store.corpus())
    hit_rates = evaluate_rankings(
        {"corrected": hits, "as typed": baseline_hits}, clicks
    )
    save_output(hit_rates, output, "correction_hit_rates")
    return hits.join(corrected, "question_id").selectExpr(
        "question_id", "hit_rank", "id", "score", "question AS corrected", "corrections"
    )


def hit_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a title and short snippet for each question's top hits."""
    documents, hits = _search_shop_documents(spark, data_dir)
    top_hits = hits.filter(F.col("hit_rank") <= verification.MAX_HITS_SHOWN)
    snippets = context.with_snippets(top_hits, documents)
    return snippets.select("question_id", "hit_rank", "title", "snippet")


def retrieve_graph_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table definitions within one hop of each question's hits."""
    documents, hits = _search_shop_documents(spark, data_dir)
    return context.get_linked_definitions(hits, documents).select(
        "question_id", "definition_id", "best_hit_rank", "hit_count", "is_hit", "text"
    )


def retrieve_learned_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five documents per question, using embeddings learned from the corpus."""
    hits = latent_search(
        build_shop_migration(spark, data_dir).documents(),
        _load_questions(spark, data_dir),
    )
    return hits.select("question_id", "hit_rank", "id", "score")


def retrieve_hybrid_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate and index the shop, then return the top five documents for each question's text.

    Keyword and vector rankings are fused, and each hit includes the IDs of its linked definitions.
    Also saves each ranking's hit rate for the document that contains the clicked product.
    """
    store = open_output_store(spark, output)
    build_shop_migration(spark, data_dir).run(store)
    index_store(store)
    candidates = materialize(hybrid_candidates(store, _load_questions(spark, data_dir)))
    corpus = store.corpus()
    clicks = _find_clicked_documents(spark, data_dir, corpus)
    save_output(
        evaluate_rankings(_build_rankings(candidates), clicks),
        output,
        "document_hit_rates",
    )
    hits = context.with_context_ids(
        get_top_hits(candidates, decimals=FUSED_SCORE_DECIMALS), corpus.edges
    )
    hit_cols = ["hit_rank", "id", "keyword_rank", "vector_rank", "score"]
    return hits.selectExpr(
        "question_id", *hit_cols, "array_join(context_ids, ',') AS context_ids"
    )


def retrieve_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five rendered product rows per question, rather than whole documents."""
    lines = materialize(_render_product_lines(spark, data_dir))
    hits = broadcast_if_small(keyword_search(lines, _load_questions(spark, data_dir)))
    return _select_product_hits(hits.join(lines, "id"), "score", "text AS line")


def rank_graph_context(
    spark: SparkSession,
    data_dir: str,
    count: int = pagerank.NUM_CONTEXT_RECORDS,
    jump: float = pagerank.TELEPORT_PROBABILITY,
    error: float = pagerank.TOLERANCE_PER_NEIGHBOUR,
) -> DataFrame:
    """Rank records by personalized PageRank, seeded with each question's top five products."""
    tables = load_shop_tables(spark, data_dir)
    labels = union_all(
        table.rows.selectExpr(f"{row_label(table)} AS label") for table in tables
    )
    tasks = [
        partial(pagerank.RecordGraph.build, labels, extract_all_links(tables)),
        partial(
            keyword_search,
            _render_product_lines(spark, data_dir),
            _load_questions(spark, data_dir),
        ),
    ]
    graph, hits = run_concurrently(spark, tasks)
    seeds = hits.selectExpr("question_id", "'products/' || id AS label")
    return graph.closest_records(seeds, count, jump, error)


def retrieve_by_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products for each question by embedding similarity."""
    hits = vector_search(
        _load_product_vectors(spark, data_dir), _load_questions(spark, data_dir)
    )
    return _select_product_hits(hits, "score")


def retrieve_by_vector_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a product vector index and run approximate search, probing only the nearest cells."""
    path = next_output_path(spark, output, "vector_index")
    index = VectorIndex.build(_load_product_vectors(spark, data_dir), path)
    return _select_product_hits(index.search(_load_questions(spark, data_dir)), "score")


def retrieve_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products per question by fusing the keyword and vector rankings."""
    hits = get_top_hits(
        _retrieve_fused_candidates(spark, data_dir), decimals=FUSED_SCORE_DECIMALS
    )
    return _select_product_hits(hits, "keyword_rank", "vector_rank", "score")


def retrieval_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the keyword, vector and fused rankings against the products that users clicked."""
    candidates = materialize(_retrieve_fused_candidates(spark, data_dir))
    return evaluate_rankings(
        _build_rankings(candidates), _load_clicked_products(spark, data_dir)
    )


def learn_hybrid_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rerank the fused candidates with models trained on out-of-fold click data.

    Saves the models and their held-out hit rate, alongside that of the fusion baseline.
    """
    candidates = materialize(_retrieve_fused_candidates(spark, data_dir))
    clicks = _load_clicked_products(spark, data_dir)
    features = materialize(learning.with_features(candidates))
    weights = learning.train_fold_models(features, clicks)
    reranked = learning.rank_out_of_fold(features, weights)
    rankings = {
        "learned": reranked,
        "fusion": get_top_hits(candidates, decimals=FUSED_SCORE_DECIMALS),
    }
    save_output(learning.weights_to_dataframe(spark, weights), output, "ranking_models")
    save_output(evaluate_rankings(rankings, clicks), output, "ranking_hit_rates")
    return reranked.selectExpr(
        "question_id", "hit_rank", "fold", "id AS product_id", "score"
    )


def retrieve_entity_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve memories for each customer-specific question from that customer's collection only."""
    memories = table_memories(shop_table(spark, data_dir, shop.CUSTOMERS))
    answers = context.lookup_entity_memories(
        memories, read_shop_rows(spark, data_dir, "agent_questions")
    )
    return answers.select("question_id", "collection", "memory_id", "text", "snippet")


def entity_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's context: their memory followed by their five latest orders."""
    return build_entity_timelines(
        *load_shop_tables(spark, data_dir, [shop.CUSTOMERS, shop.SHOP_ORDERS])
    )


def episode_documents_by_day(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an index of order documents by calendar day, for date-based queries."""
    documents = table_documents(shop_table(spark, data_dir, shop.SHOP_ORDERS))
    return save_output(explode_documents_by_day(documents), output, "documents_by_day")


def verification_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the smoke-test queries for every schema in the warehouse."""
    return verification.build_schema_probes(
        describe_tables(warehouse_shapes(spark, data_dir))
    )


def probe_all_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for each table among its schema's definitions to check that it is retrievable."""
    tables = materialize(
        describe_tables(warehouse_shapes(spark, data_dir)).selectExpr(
            "schema_name AS corpus",
            "rel_id AS id",
            f"{definition_markdown('row_estimate')} AS text",
            f"{verification.RELATION_QUESTION_SQL} AS question",
        )
    )
    hits = keyword_search(tables, tables.withColumnRenamed("id", "question_id"))
    return hits.selectExpr(
        "question_id AS rel_id", "hit_rank", "id AS hit_rel_id", "score"
    )


def verify_migration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate the shop, run its probe queries against the store and return the results."""
    migration = build_shop_migration(spark, data_dir)
    store = open_output_store(spark, output)
    migration.run(store)
    corpus = store.corpus()
    save_output(verification.count_stored_rows(corpus), output, "stored_totals")
    results = verification.run_probes(
        corpus, verification.build_schema_probes(migration.described)
    )
    return results.select(
        "probe", "hit_rank", "question", "hits", "dirty_hits", "title", "snippet"
    )


def _load_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    questions = context.filter_general_questions(
        read_shop_rows(spark, data_dir, "agent_questions")
    )
    return questions.withColumnRenamed("embedding", "vector")


def _load_clicked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_questions(spark, data_dir).selectExpr(
        "question_id", "opened_product_id AS opened_id"
    )


def _find_clicked_documents(
    spark: SparkSession, data_dir: str, corpus: Corpus
) -> DataFrame:
    product_corpus = replace(
        corpus, documents=corpus.documents.filter("pg_table = 'products'")
    )
    clicks = _load_clicked_products(spark, data_dir).selectExpr(
        "*", "'products/' || opened_id AS label"
    )
    return clicks.join(record_homes(product_corpus), "label").withColumn(
        "opened_id", F.col("id")
    )


def _build_indexed_store(
    spark: SparkSession, data_dir: str, output: str | None
) -> ContextStore:
    store = open_output_store(spark, output)
    build_shop_migration(spark, data_dir).run(store)
    refresh_keyword_index(store)
    return store


def _search_shop_documents(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    documents = build_shop_migration(spark, data_dir).documents()
    return documents, keyword_search(documents, _load_questions(spark, data_dir))


def _render_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = render(shop_table(spark, data_dir, shop.PRODUCTS), keep={"id": "id"})
    return lines.selectExpr("id", "line AS text")


def _load_product_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_shop_rows(spark, data_dir, "products").selectExpr(
        "id", "embedding AS vector"
    )


def _retrieve_fused_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    questions = _load_questions(spark, data_dir)
    searches = [
        partial(
            keyword_search,
            _render_product_lines(spark, data_dir),
            questions,
            FUSION_TOP_K,
        ),
        partial(
            vector_search,
            _load_product_vectors(spark, data_dir),
            questions,
            FUSION_TOP_K,
        ),
    ]
    return fuse_rankings(*run_concurrently(spark, searches))


def _build_rankings(candidates: DataFrame) -> dict[str, DataFrame]:
    return {
        "keyword": candidates.withColumnRenamed("keyword_rank", "hit_rank"),
        "vector": candidates.withColumnRenamed("vector_rank", "hit_rank"),
        "fusion": get_top_hits(candidates, 2 * FUSION_TOP_K, FUSED_SCORE_DECIMALS),
    }


def _select_product_hits(hits: DataFrame, *extra_cols: str) -> DataFrame:
    return hits.selectExpr("question_id", "hit_rank", "id AS product_id", *extra_cols)
