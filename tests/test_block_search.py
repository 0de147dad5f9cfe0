"""Tests comparing block-pruned search with exhaustive scoring of every posting."""

import random

import pytest

from tablecontext.operators import frames
from tablecontext.operators.frames import create_local_df
from tablecontext.retrieval.block_index import BlockIndex
from tablecontext.retrieval.keyword import KeywordIndex
from tests.support import get_physical_plan, collect_sorted_rows

WORDS = [f"w{rank}" for rank in range(300)]


def generate_random_text(rng, length):
    return " ".join(rng.choices(WORDS, [1 / rank for rank in range(1, 301)], k=length))


@pytest.fixture(scope="module")
def indexes(spark, tmp_path_factory):
    rng = random.Random(0)
    index_dir = tmp_path_factory.mktemp("indexes")
    texts = (
        [generate_random_text(rng, rng.randrange(40)) for _ in range(600)]
        + ["same w0"] * 300
        + [None]
    )
    rng.shuffle(texts)
    documents = create_local_df(spark, enumerate(texts), "id long, text string")
    string_id_documents = documents.selectExpr("string(id) AS id", "text")
    keyword_index = KeywordIndex.build(string_id_documents, f"{index_dir}/keywords")
    BlockIndex.build(keyword_index, f"{index_dir}/blocks", zone_size=4)
    return keyword_index, BlockIndex.load(spark, f"{index_dir}/blocks")


@pytest.mark.parametrize(("hits", "values_in_filter"), [(5, 2000), (1, 0)])
def test_search_returns_exact_hits_while_pruning_most_blocks(
    spark, indexes, monkeypatch, hits, values_in_filter
):
    monkeypatch.setattr(frames, "MAX_VALUES_IN_FILTER", values_in_filter)
    rng = random.Random(1)
    question_texts = [generate_random_text(rng, rng.randint(1, 6)) for _ in range(40)]
    question_texts += ["same", "W0, same!", "w299 unheard", "unheard", "", None]
    questions = create_local_df(
        spark, enumerate(question_texts), "question_id long, question string"
    )
    keyword_index, block_index = indexes
    result = block_index.search(questions, hits)
    columns = ["question_id", "hit_rank", "id", "round(score, 9)"]
    expected = collect_sorted_rows(
        keyword_index.search(questions, hits).selectExpr(*columns)
    )
    assert collect_sorted_rows(result.hits.selectExpr(*columns)) == expected
    metrics = result.effort.first()
    assert 0 < metrics.blocks_scored < metrics.blocks / 3
    assert 0 < metrics.postings_scored < metrics.postings / 3


def test_block_filter_is_pushed_down_to_scan(spark, indexes):
    selected_blocks = frames.filter_by_keys(
        indexes[1].blocks, spark.range(2).toDF("block_no")
    )
    assert (
        "PushedFilters: [In(block_no, [0,1])]" in get_physical_plan(selected_blocks)
        and selected_blocks.count() == 2
    )
