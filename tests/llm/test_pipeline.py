"""End-to-end pipeline tests on synthetic documents designed to exercise every stage."""

from collections import Counter

import corpus_pipeline
from tablecontext.llm.jobs import load_piece_vocabulary
from tablecontext.llm.segmentation import decode_segmentations
from tablecontext.scratch import materialize
from tests.llm.support import documents, generate_prose, with_clashing_columns, words_of
from tests.support import collect_as_dict


def run_stages(spark, docs, data_dir):
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(data_dir)))
        outputs.append(docs)
    return outputs


def test_each_stage_processes_previous_stage_output(spark, tiny_dir):
    clean = [generate_prose(seed, 300) for seed in range(20)]
    passage = generate_prose(99, 60)
    texts = [
        *clean,
        f"{generate_prose(20)}\n{passage}",
        f"{generate_prose(21)}\n{passage}",
        passage,
        clean[0],
    ]
    texts += [" | ".join(words_of(generate_prose(22))), "too short", None, clean[1]]
    ids = [*range(len(texts) - 1), 1]
    sources = ["a", "a", "a", None] * 7
    docs = with_clashing_columns(documents(spark, texts, ids, sources))
    *tables, encoded = run_stages(spark, docs, tiny_dir)
    assert all(table.columns == docs.columns for table in tables)
    filtered, deduped, span_deduped, mixed = (
        Counter(row.doc_id for row in t.collect()) for t in tables
    )
    assert filtered == Counter([*range(24), 1])
    assert deduped == Counter(range(23)) and span_deduped == Counter(range(22))
    remaining = collect_as_dict(tables[2], "doc_id", "text")
    assert remaining == dict(enumerate([*texts[:21], f"{generate_prose(21)}\n"]))
    assert tables[2].filter("n_chars != length(text)").isEmpty()
    assert len(mixed) < len(span_deduped) and max(mixed.values()) == 3
    decoded = decode_segmentations(encoded, load_piece_vocabulary()).collect()
    assert Counter(row.doc_id for row in decoded) == mixed
    assert all(row.text == remaining[row.doc_id] for row in decoded)
    assert encoded.select("ids").distinct().count() == mixed.total()


def test_encodes_every_duplicate_of_short_and_long_texts(spark, tmp_path):
    texts = ["x"] * 3 + [""] * 5 + [None] * 2 + [generate_prose(0, 40_000)] * 3
    encoded = corpus_pipeline.encode_pieces(
        spark, documents(spark, texts, [7] * 13), str(tmp_path)
    )
    decoded = (
        decode_segmentations(encoded, load_piece_vocabulary()).select("text").collect()
    )
    assert Counter(row.text for row in decoded) == Counter(text or "" for text in texts)


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
