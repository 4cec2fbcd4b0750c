"""Test streaming exact deduplication across micro-batches, replays and hash collisions."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from tests.llm.corpora import documents, random_text, add_conflicting_columns
from tests.rows import to_sorted_tuples, to_tuples
from tillsift.llm.exact_dedup import ExactDedupStream, sha256, remove_exact_duplicates

LONG_TEXT = random_text("long", 100_000)
BATCHES = [
    [(5, "a b"), (6, "ab"), (7, "cd"), (8, None), (9, LONG_TEXT), (10, "é\u00a0")],
    [
        (1, "a\tb"),
        (2, "c \v\f\r\nd"),
        (3, ""),
        (4, "AB"),
        (11, LONG_TEXT[:-1] + "x"),
        (12, "é"),
    ],
    [
        (13, LONG_TEXT),
        (14, "AB"),
        (None, "a b"),
        *((n, "hot") for n in range(100, 200)),
    ],
]


def brute_force_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        sort_key = (-len(text or ""), doc_id is None, doc_id)
        groups[b"".join((text or "").encode().split())].append(sort_key)
    return to_sorted_tuples(
        (sort_key[2], min(group)[2], len(group), sort_key == min(group))
        for group in groups.values()
        for sort_key in group
    )


def length_as_digest(content):
    return length(content).cast("string").cast("binary")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("digest", [sha256, length_as_digest])
def test_detects_duplicates_across_batches_and_restarts(spark, tmp_path, digest):
    stream = ExactDedupStream(
        spark, str(tmp_path / "the landing"), str(tmp_path / "store"), digest
    )
    for batch_id, batch in enumerate(BATCHES):
        documents(spark, batch).write.mode("append").parquet(stream.landing)
        stream.start().awaitTermination()
        if batch_id == 1:
            for commit in (tmp_path / "store/checkpoint/commits").glob("*1*"):
                commit.unlink()
    actual = to_sorted_tuples(
        stream.groups(), "doc_id", "keep_id", "group_size", "kept"
    )
    assert actual == brute_force_duplicate_groups(sum(BATCHES, []))


def test_state_store_uses_rocksdb_and_references_first_seen_record(spark, tmp_path):
    stream = ExactDedupStream(spark, str(tmp_path / "landing"), str(tmp_path / "store"))
    for doc_id in (2, 1):
        documents(spark, [(doc_id, "same")]).write.mode("append").parquet(
            stream.landing
        )
        query = stream.start()
        query.awaitTermination()
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    state = spark.read.format("statestore").load(f"{stream.store}/checkpoint")
    ((key, (entry,)),) = state.select("key", "value").collect()
    assert (len(key.digest), entry.doc_id, entry.place.row) == (32, 2, 0)
    assert to_sorted_tuples(stream.verdicts.read(), "doc_id", "original_id") == [
        (1, 2),
        (2, 2),
    ]


def test_removes_duplicate_rows_and_preserves_columns(spark):
    rows = [*[(1, "x", "a")] * 3, (1, "y", None), *[(None, None, None)] * 2]
    docs = add_conflicting_columns(documents(spark, rows))
    deduped = remove_exact_duplicates(docs)
    assert deduped.columns == docs.columns and to_sorted_tuples(
        deduped
    ) == to_sorted_tuples(set(to_tuples(docs)))


def test_empty_input_returns_no_rows(spark):
    assert remove_exact_duplicates(documents(spark, [])).isEmpty()
