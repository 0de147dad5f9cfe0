"""Tests for the storage and search costs of the keyword index."""

from tablecontext.operators.frames import create_local_df
from tablecontext.retrieval import keyword
from tablecontext.retrieval.keyword import KeywordIndex
from tests.support import collect_sorted_rows, table_size_bytes


def test_multiple_question_sets_are_batched_into_one_search(
    spark, tmp_path, monkeypatch
):
    texts = enumerate(["oak table", "oak chair", "elm chair chair", None])
    documents = create_local_df(spark, texts, "id int, text string")
    index = KeywordIndex.build(documents, f"{tmp_path}/index")
    numeric_id_rows = [(1, "oak"), (-2, "elm chair"), (3, None)]
    string_id_rows = [("1", "table"), ("a:b", "chair")]
    question_sets = [
        create_local_df(spark, numeric_id_rows, "question_id bigint, question string"),
        create_local_df(spark, string_id_rows, "question_id string, question string"),
        create_local_df(spark, [], "question_id int, question string"),
    ]
    expected = [
        collect_sorted_rows(index.search(questions)) for questions in question_sets
    ]
    rank_calls, original_rank = [], keyword._rank
    monkeypatch.setattr(
        keyword, "_rank", lambda *args: rank_calls.append(args) or original_rank(*args)
    )
    assert [
        collect_sorted_rows(hits) for hits in index.search_each(question_sets)
    ] == expected
    assert list(map(len, expected)) == [4, 3, 0] and len(rank_calls) == 1


def test_terms_with_common_prefix_compress_to_under_one_byte_each(spark, tmp_path):
    words_expr = "transform(sequence(0, 4999), at -> struct(hash(id, at), id * 5000 + at AS word))"
    text_expr = f"array_join(sort_array({words_expr}).word, ' ') AS text"
    documents = spark.range(0, 40, 1, 1).selectExpr("id", text_expr)
    index = KeywordIndex.build(documents, f"{tmp_path}/index")
    assert table_size_bytes(index.entries) < 200_000
    assert (
        index.postings().filter("try_cast(term AS int) div 5000 = id").count()
        == 200_000
    )
    assert index.vocabulary().count() == 200_000
