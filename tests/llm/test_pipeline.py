"""Tests for the corpus pipeline. The documents and benchmark are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from corpus_pipeline import STAGES, run
from feedlens.sources.tables import literal_table
from tests.comparing import assert_rows_equal, to_tuples
from tests.llm.corpus import make_random_text, make_docs_df
from tests.llm.test_quality import make_labeled_texts
from tests.llm.test_tokens import reference_token_ids

CONFLICTING_COLUMNS = (
    "score",
    "predicted",
    "kept",
    "n_words",
    "removed_lines",
    "bucket",
    "a.b",
)
ITEM = make_random_text(30, 901)
LEAKED = make_random_text(200, 902)
FOOTER = make_random_text(12, 903)
TEXTS, QUALITY = make_labeled_texts(100)
EDGE_CASE_ROWS = [
    (None, TEXTS[1]),
    (1, None),
    (2, ""),
    *[(3, TEXTS[3])] * 2,
    (4, make_random_text(100_000, 0)),
]


def write_corpus(spark, corpus_dir, rows: list[tuple]) -> str:
    tables = {
        "documents": make_docs_df(spark, rows, *CONFLICTING_COLUMNS).withColumn(
            "n_chars", length("text")
        ),
        "labels": literal_table(
            spark, list(enumerate(QUALITY)), "doc_id bigint, quality int"
        ),
        "benchmark": literal_table(
            spark, [(1, ITEM), (2, LEAKED)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, output_dir):
    injected_docs = {
        100: f"{make_random_text(150, 100)}\n{FOOTER}",
        101: f"{make_random_text(150, 101)}\n{FOOTER}",
        102: TEXTS[1],
        103: TEXTS[99].replace(" a ", "\na "),
        104: f"{make_random_text(150, 104)} {ITEM}",
        105: LEAKED,
        106: None,
    }
    rows = [*enumerate(TEXTS), (2, TEXTS[2]), *injected_docs.items()]
    packed_df = run(spark, write_corpus(spark, tmp_path, rows), output_dir)

    expected = {
        doc_id: text
        for doc_id, text in rows
        if text and (doc_id > 99 or QUALITY[doc_id])
    }
    changes_by_stage = {
        "quality_classifier": {},
        "line_dedup": {101: make_random_text(150, 101), 102: None},
        "jaccard_join": {103: None},
        "decontamination": {104: f"{make_random_text(150, 104)} …", 105: None},
    }
    for name, changes in changes_by_stage.items():
        expected = {
            doc_id: text for doc_id, text in (expected | changes).items() if text
        }
        stage_df = spark.read.parquet(f"{output_dir}/{name}")
        assert stage_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "n_chars"]
        extra_values = ["mine"] * len(CONFLICTING_COLUMNS)
        assert_rows_equal(
            stage_df.distinct(),
            [(i, text, *extra_values, len(text)) for i, text in expected.items()],
        )
    token_counts = [
        (doc_id, len(reference_token_ids(text))) for doc_id, text in expected.items()
    ]
    assert_rows_equal(packed_df.groupBy("doc_id").sum("n_tokens"), token_counts)


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality_classifier", [None, 3, 3, 4]),
        ("line_dedup", [None, 1, 2, 3, 4]),
        ("jaccard_join", [None, 1, 2, 3, 4]),
        ("decontamination", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows(spark, tmp_path, name, ids):
    corpus_dir = write_corpus(spark, tmp_path, EDGE_CASE_ROWS)
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").withColumn(
        "lang", lit(None)
    )
    result_df = dict(STAGES)[name](spark, docs_df, corpus_dir)
    assert result_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        result_df.select("doc_id", "text"), [(i, dict(EDGE_CASE_ROWS)[i]) for i in ids]
    )


def test_packing_stage_preserves_all_edge_case_rows(spark, tmp_path):
    packed_df = dict(STAGES)["packing"](
        spark, make_docs_df(spark, EDGE_CASE_ROWS, *CONFLICTING_COLUMNS), str(tmp_path)
    )
    assert_rows_equal(
        packed_df.filter("token_start = 0").select("doc_id"),
        [row[:1] for row in EDGE_CASE_ROWS],
    )
    n_tokens = sum(len(reference_token_ids(text)) for _, text in EDGE_CASE_ROWS)
    assert_rows_equal(packed_df.agg(F.sum("n_tokens")), [(n_tokens,)])


def test_empty_corpus_returns_no_batches(spark, tmp_path):
    assert to_tuples(run(spark, write_corpus(spark, tmp_path, []))) == []
