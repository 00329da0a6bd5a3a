"""Test each stage of the corpus pipeline on synthetic documents."""

import random

import corpus_pipeline
from tallyhouse.session import materialize
from tests.llm.corpus import documents, replace_random_words, generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_applies_and_leaves_clean_documents_unchanged(spark, tmp_path):
    rng = random.Random(8)
    clean_texts = {doc_id: generate_text(rng, 100) for doc_id in range(30)}
    unique_text = generate_text(rng, 80)
    source_words = clean_texts[2].split()
    dirty_texts = {
        30: None,
        31: "",
        32: "spam " * 100,
        33: clean_texts[0].replace(" ", "\n"),
        34: replace_random_words(rng, clean_texts[1], 1),
        35: f"{' '.join(source_words[:60])} {unique_text}",
        36: " ".join(source_words[10:40]),
        None: generate_text(rng, 30_000),
    }
    rows = [
        (n, text, "en", f"src{n % 3}", len(text)) for n, text in clean_texts.items()
    ]
    rows += [rows[5], *[(n, text, None, None, None) for n, text in dirty_texts.items()]]

    docs_df = documents(spark, rows, SCHEMA)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.columns == corpus_pipeline.COLUMNS
        stage_outputs.append(docs_df.collect())
    filtered, doc_deduped, passage_deduped, mixed = [
        {row.doc_id: row for row in rows} for rows in stage_outputs
    ]

    assert filtered.keys() == {*clean_texts, 33, 34, 35, 36, None}
    assert doc_deduped.keys() == {*clean_texts, 35, 36, None} and len(
        stage_outputs[1]
    ) == len(doc_deduped)
    assert {n: row.text for n, row in passage_deduped.items()} == clean_texts | {
        35: unique_text,
        None: dirty_texts[None],
    }
    assert passage_deduped[35].n_chars == len(unique_text)
    assert mixed and mixed.items() <= passage_deduped.items()
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).collect()
    assert {row.doc_id for row in encoded} == mixed.keys()
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in encoded
    )


def test_handles_empty_corpus(spark, tmp_path):
    documents(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
