from collections import Counter
from itertools import pairwise

import corpus_pipeline
from flowgauge import cli
from flowgauge.llm.__main__ import JOBS
from flowgauge.sources.workspace import Table
from tests.llm.support import assert_extra_columns_intact, generate_text, table

DOCUMENT_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    long_text = generate_text(1, 20_000)
    low_quality_texts = {
        1: None,
        2: "",
        3: "too short",
        4: generate_text(2).replace(" ", " ### "),
    }
    # The email address is synthetic test data.
    rare_source_texts = {
        10: generate_text(3),
        11: generate_text(3),
        12: f"{generate_text(4)} ann@example.com",
        None: generate_text(5),
    }
    rows = [
        (doc_id, text, None, "rare", None)
        for doc_id, text in (low_quality_texts | rare_source_texts).items()
    ] * 2
    rows += [(20, long_text, "en", None, 0), (21, f"{long_text} more", "en", None, 0)]
    stage_dfs = [table(spark, rows, DOCUMENT_SCHEMA)]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        stage_dfs.append(spark.read.parquet(f"{tmp_path}/{name}"))

    for input_df, output_df in pairwise(stage_dfs[:-1]):
        assert_extra_columns_intact(output_df, input_df)
    filtered, deduplicated, redacted, mixed, packed = (
        df.collect() for df in stage_dfs[1:]
    )
    assert Counter(row.doc_id for row in filtered) == {
        10: 2,
        11: 2,
        12: 2,
        None: 2,
        20: 1,
        21: 1,
    }
    assert Counter(row.doc_id for row in deduplicated) == {10: 1, 12: 1, None: 1, 20: 1}
    expected_texts = {
        10: generate_text(3),
        12: f"{generate_text(4)} [EMAIL]",
        None: generate_text(5),
        20: long_text,
    }
    assert {row.doc_id: row.text for row in redacted} == expected_texts and all(
        row.n_chars == len(row.text) for row in redacted
    )
    assert Counter(row.doc_id for row in mixed) == {10: 3, 12: 3, None: 3, 20: 1}
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert len({(row.sequence_id, row.offset) for row in packed}) == len(packed)


def test_job_runs_from_cli(spark, data_dir, tmp_path):
    assert (
        cli.main(["document_licenses", data_dir, "--save-to", str(tmp_path)], JOBS) == 0
    )
    assert (
        Table(spark, str(tmp_path)).read().count()
        == spark.read.parquet(f"{data_dir}/documents.parquet").count()
    )


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
