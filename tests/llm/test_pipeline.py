"""Tests for the pipeline from raw documents to token IDs, using a corpus with known defects."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ebbwatch.execution import create_small_dataframe
from ebbwatch.sources.store import OutputStore
from tests.llm import corpus

SCHEMA = "doc_id long, text string, lang string, source string"
CLEAN, JUNK = range(100), range(100, 140)
COPY, NEAR_COPY, QUOTING, ONLY_QUOTING, NULL, EMPTY = range(200, 206)


@pytest.fixture(scope="module")
def texts():
    # The low-quality documents are synthetic test data.
    rng = random.Random(1)
    texts = {
        doc_id: corpus.generate_text(rng, rng.randint(60, 300)) for doc_id in CLEAN
    }
    texts |= {doc_id: "BUY!! NOW!! " * rng.randint(20, 99) for doc_id in JUNK}
    texts[3] = corpus.generate_text(rng, 300)
    quotation = " ".join(texts[3].split()[:90])
    return texts | {
        COPY: texts[1],
        NEAR_COPY: texts[2] + " extra",
        QUOTING: corpus.generate_text(rng, 100) + "\n" + quotation,
        ONLY_QUOTING: quotation,
        NULL: None,
        EMPTY: "",
    }


def write_tables(spark, folder, rows, labels):
    docs = create_small_dataframe(spark, rows, SCHEMA).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs = corpus.with_clashing_columns(docs).withColumns(
        {"size": F.lit(-1), "n_words": F.lit(-1)}
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    create_small_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return docs


def test_each_stage_produces_expected_output(spark, texts, tmp_path):
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3])
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in (*CLEAN, *JUNK)]
    docs = write_tables(spark, tmp_path, [*rows, rows[5]], labels)
    store = OutputStore.open(spark, str(tmp_path / "out"), "corpus")
    result = corpus_pipeline.run(spark, str(tmp_path), store.root).collect()
    stage_dfs = [
        spark.read.parquet(store.latest(name).path)
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    filtered, deduplicated, trimmed, mixed = (df.collect() for df in stage_dfs[:-1])

    assert {row.doc_id for row in filtered} == {
        *CLEAN,
        COPY,
        NEAR_COPY,
        QUOTING,
        ONLY_QUOTING,
    }
    assert sorted(row.doc_id for row in deduplicated) == [*CLEAN, QUOTING, ONLY_QUOTING]
    expected = {doc_id: texts[doc_id].split("\n")[0] for doc_id in (*CLEAN, QUOTING)}
    assert {row.doc_id: row.text for row in trimmed} == expected
    assert all(row.n_chars == len(row.text) for row in trimmed)

    def count_words(rows):
        return sum(len(row.text.split()) for row in rows)

    assert count_words(mixed) == pytest.approx(1.5 * count_words(trimmed), rel=0.02)
    assert set(Counter(row.doc_id for row in mixed).values()) == {1, 2}
    assert Counter(row.doc_id for row in result) == Counter(row.doc_id for row in mixed)
    assert all(
        row.round_trips and row.n_tokens and row.size == row.n_words == -1
        for row in result
    )
    assert corpus.preserves_colliding_columns(result)


def test_resumes_interrupted_run_and_restarts_when_input_changes(
    spark, tmp_path, monkeypatch
):
    docs = write_tables(spark, tmp_path, [(1, "a", None, "web")], [])
    stage_calls = []

    def first_stage(spark, docs, sf_dir):
        stage_calls.append("first")
        return docs

    def second_stage(spark, docs, sf_dir):
        stage_calls.append("second")
        if stage_calls.count("second") == 1:
            raise InterruptedError
        return docs

    def run():
        return corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).count()

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(InterruptedError):
        run()
    assert run() == run() == 1 and stage_calls == ["first", "second", "second"]
    docs.write.mode("append").parquet(f"{tmp_path}/documents.parquet")
    assert run() == 2 and stage_calls[3:] == ["first", "second"]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
