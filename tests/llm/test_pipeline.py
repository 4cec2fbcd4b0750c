"""Test the corpus pipeline end to end on a corpus with injected data quality issues."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    make_labelled_texts,
    random_text,
    table,
    add_conflicting_columns,
)
from tests.llm.test_packing import count_valid_sequences
from tests.rows import to_sorted_tuples, to_tuples
from tillsift.runtime.scratch import materialize

LABELLED_DOCS = make_labelled_texts(200)
LONG_TEXT = random_text("long", 40_000)
ROWS = [
    *(
        (doc_id, text, "hot" if doc_id % 2 else f"s{doc_id % 6}")
        for doc_id, text, _ in LABELLED_DOCS
    ),
    (300, LABELLED_DOCS[0][1].replace(" ", ""), "hot"),
    (301, LABELLED_DOCS[2][1].upper(), "hot"),
    *[(302, "a repeated row", None)] * 2,
    *[
        (303, None, None),
        (304, "", None),
        (None, "no id", None),
        (305, LONG_TEXT, "hot"),
    ],
]


def write_corpus(spark, data_dir, rows, labelled_rows) -> str:
    add_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = table(spark, "doc_id long, text string, toxic int", labelled_rows).drop(
        "text"
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, ROWS, LABELLED_DOCS)
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].schema == stage_dfs[0].schema
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir), name))

    id_counts = [
        Counter(doc_id for (doc_id,) in to_tuples(docs, "doc_id")) for docs in stage_dfs
    ]
    toxic, exact_duplicates, near_duplicates, surplus = (
        set(a - b) for a, b in zip(id_counts[:4], id_counts[1:])
    )
    assert toxic == {doc_id for doc_id, _, label in LABELLED_DOCS if label}
    assert (exact_duplicates, near_duplicates) == ({300, 302, 304}, {301})
    assert surplus and surplus < {
        doc_id for doc_id, _, source in ROWS if source == "hot"
    }
    assert id_counts[-1].keys() == id_counts[-2].keys()
    count_valid_sequences(
        to_tuples(stage_dfs[-1], "sequence_id", "offset", "length"), 4096
    )

    columns = "doc_id", "piece", "ids"
    assert to_sorted_tuples(
        corpus_pipeline.run(spark, data_dir), *columns
    ) == to_sorted_tuples(stage_dfs[-1], *columns)


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None)] * 2], ids=["no rows", "only nulls"]
)
def test_handles_empty_or_all_null_corpus(spark, tmp_path, rows):
    packed = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, []))
    assert to_tuples(packed, "doc_id", "length") == [(None, 1)] * bool(rows)
