import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starmart.llm import queries, runtime, secret_scan
from tests.llm.support import create_df, sorted_rows, random_text

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Fake credential for testing.
SECRET = "password = correct-horse-42"


def write_inputs(spark, data_dir, docs, benchmark_items):
    create_df(spark, docs, DOCS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path, rng):
    original = random_text(rng, 200, "abcdefgh")
    benchmark_text = random_text(rng, 30, "abcdefgh")
    other = random_text(rng, 200, "stuvwxyz")
    texts = {
        1: original,
        2: f"{original} ab",
        3: original,
        4: f"bad cafe {benchmark_text.upper()}",
        5: f"{other} {SECRET}",
    }
    texts |= {6: None, 7: "", 8: "404", 9: random_text(rng, 60_000, "stuvwxyz")}
    labels = {1: "first", 2: "first", 9: "second"}
    docs = [
        (doc_id, text, labels.get(doc_id), None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    write_inputs(spark, tmp_path, docs, [(1, benchmark_text)])

    token_rows = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == create_df(spark, [], DOCS_SCHEMA).dtypes for df in stage_dfs
    )
    ids_by_stage = [sorted(row.doc_id for row in df.collect()) for df in stage_dfs]
    assert ids_by_stage == [[1, 2, 3, 4, 5, 9], [1, 4, 5, 9], [1, 5, 9], [1, 5, 9]]
    assert all(row.n_chars == len(row.text) for row in stage_dfs[-1].collect())
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.BYTE_TOKENIZER))
    assert {row.doc_id: tokenizer.decode(row.ids) for row in token_rows} == {
        1: original,
        5: f"{other} [SECRET]",
        9: texts[9],
    }
    assert all(row.round_trips for row in token_rows)


@pytest.mark.parametrize("name", ["near_dedup", "decontamination", "secret_scan"])
def test_intermediate_stages_preserve_clean_edge_case_rows(spark, small_dir, name):
    rows = [(None,) * 5, (1, "", None, None, 0), (None, "no id", "en", "web", 5)]
    rows += [(2, "twice", "en", "web", None)] * 2
    docs_df = create_df(spark, rows, DOCS_SCHEMA)
    assert sorted_rows(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, small_dir).collect()
    ) == sorted_rows(docs_df.collect())


def test_output_is_unchanged_with_broadcast_disabled(spark, small_dir, monkeypatch):
    expected = sorted_rows(corpus_pipeline.run(spark, small_dir).collect())
    for module in (runtime, secret_scan):
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", -1)
    assert sorted_rows(corpus_pipeline.run(spark, small_dir).collect()) == expected
    assert (
        0.8
        < len(expected) / queries.read_table(spark, small_dir, "documents").count()
        < 1
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_inputs(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
