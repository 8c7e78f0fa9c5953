import random
from collections import Counter

import pytest

from flowgauge.llm import expected_sql
from flowgauge.llm.quality import COUNT_COLUMNS, Rule, assess_quality, drop_low_quality
from flowgauge.llm.queries import document_quality
from tests.llm.support import (
    assert_extra_columns_intact,
    generate_words,
    get_executed_plan,
    generate_text,
    table,
)
from tests.support import assert_matches_sql, collect_by_key, load_pandas


def test_counts_match_hand_computed_values(spark):
    text = "a b c d\n \t\na b c d\nThe #é😀|\x0b<x> z\r\n- end..."
    row = assess_quality(table(spark, [(1, text)])).first()
    assert {name: row[name] for name in COUNT_COLUMNS} == {
        "n_words": 14,
        "word_chars": 26,
        "n_symbols": 4,
        "n_dup_lines": 1,
        "n_repeat_words": 8,
        "n_stop_words": 3,
        "n_lines": 4,
        "n_bullet_lines": 1,
        "n_ellipsis_lines": 1,
    }


def test_repeated_words_match_brute_force(spark):
    rng = random.Random(1)
    tokenized_docs = [rng.choices("abc", k=doc_id % 25) for doc_id in range(200)]
    actual = collect_by_key(
        assess_quality(table(spark, enumerate(map(" ".join, tokenized_docs)))), "doc_id"
    )
    for doc_id, words in enumerate(tokenized_docs):
        trigrams = list(zip(words, words[1:], words[2:]))
        repeated_positions = {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigrams.count(trigram) > 1
            for offset in range(3)
        }
        assert actual[doc_id].n_repeat_words == len(repeated_positions)


def test_each_rule_rejects_only_its_target_document(spark):
    lines = [generate_text(seed, 20) for seed in range(6)]
    failing_texts = {
        "too_short": generate_text(1, 49),
        "repeated_phrases": f"{generate_text(1, 30)} {generate_text(1, 30)}",
        "word_length": " ".join(
            word if len(word) < 5 else word * 3 for word in generate_text(1).split()
        ),
        "symbols": generate_text(1).replace(". ", ".## "),
        "few_stop_words": " ".join(generate_words(random.Random(1), 80)),
        "repeated_lines": "\nmenu\n".join(lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}…" for line in lines),
    }
    passing_texts = {
        "shortest": generate_text(1, 50),
        "framed": f"The Daily\n{generate_text(1)}\nThe Daily",
    }
    docs_df = table(
        spark, (failing_texts | passing_texts).items(), "doc_id STRING, text STRING"
    )
    actual = {
        row.doc_id: (row.broken_rules, row.kept)
        for row in assess_quality(docs_df).collect()
    }
    assert actual == dict.fromkeys(passing_texts, ([], True)) | {
        name: ([name], False) for name in failing_texts
    }


def test_handles_edge_case_rows(spark):
    blank_rows = [(1, None), (2, ""), (3, " \n")]
    docs_df = table(
        spark,
        [
            *blank_rows,
            (None, generate_text(1)),
            (4, generate_text(2)),
            (4, generate_text(2)),
            (5, generate_text(3, 200_000)),
        ],
    )
    actual = Counter(
        (row.doc_id, row.n_words, row.kept) for row in assess_quality(docs_df).collect()
    )
    expected_passing = [
        (None, 80, True),
        (4, 80, True),
        (4, 80, True),
        (5, 200_000, True),
    ]
    assert actual == Counter(
        [(1, 0, False), (2, 0, False), (3, 0, False), *expected_passing]
    )
    assert Counter(row.doc_id for row in drop_low_quality(docs_df).collect()) == {
        None: 1,
        4: 2,
        5: 1,
    }
    assert_extra_columns_intact(drop_low_quality(docs_df), docs_df)
    assert assess_quality(table(spark, [])).collect() == []


def test_applies_and_validates_custom_rules(spark):
    docs_df = table(spark, [(1, "uno dos"), (2, "uno dos tres"), (3, "dos")])
    rules = [
        Rule("long", "n_words", at_most=2),
        Rule("stop", "n_stop_words", per="n_words", at_least=0.5),
    ]
    assert [
        row.doc_id for row in drop_low_quality(docs_df, rules, {"uno"}).collect()
    ] == [1]
    with pytest.raises(ValueError, match="n_vowels"):
        Rule("typo", "n_vowels", at_least=1)


def test_plan_has_no_python_udfs_or_shuffles(spark, data_dir):
    plan = get_executed_plan(
        assess_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange", "Generate"))


def test_job_matches_reference_sql_and_quality_labels(spark, larger_data_dir):
    quality_df = document_quality(spark, larger_data_dir)
    assert_matches_sql(quality_df, expected_sql.DOCUMENT_QUALITY, larger_data_dir)
    labelled_pdf = (
        quality_df.toPandas()
        .query("not base_failed")
        .merge(load_pandas(larger_data_dir, "labels"))
    )
    assert (labelled_pdf.kept == (labelled_pdf.quality == 1)).mean() > 0.98
