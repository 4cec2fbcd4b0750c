"""Test license scanning against a brute-force search for every notice at every word position."""

import random
import re

import pytest

from tests.llm.corpora import documents, random_text, add_conflicting_columns
from tests.rows import to_sorted_tuples, to_tuples
from tillsift.llm.licenses import find_notices, license_scan
from tillsift.llm.notices import NOTICES, Notice

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_notice_matches(text: str | None) -> list[tuple[int, int]]:
    words = dict(
        enumerate(re.findall(WORD_PATTERN, (text or "").encode().lower().decode()))
    )
    matches = []
    for notice_index, notice in enumerate(NOTICES):
        keywords = {
            offset: notice.words[offset]
            for phrase in notice.key_phrases
            for offset in phrase
        }
        anchor = min(keywords)
        for position in (
            position for position, word in words.items() if word == keywords[anchor]
        ):
            if all(
                words.get(position - anchor + offset) == word
                for offset, word in keywords.items()
            ):
                matches.append((notice_index, position))
    return sorted(matches)


def test_finds_all_notice_occurrences(spark):
    rng = random.Random(4)
    notice_texts = [notice.wording for notice in NOTICES]
    texts = [
        None,
        "",
        "MIT license",
        "mit\u00a0license",
        "GNU general licen\u017fe",
        *notice_texts,
    ]
    texts += [
        "cc cc by by cc-BY_nc",
        f"{random_text(1, 50_000)} apache license",
        "cc by " * 3_000,
    ]
    for _ in range(60):
        words = " ".join(rng.choices(notice_texts, k=4)).split()
        texts.append(" ".join(word for word in words if rng.random() < 0.9))
    rows = [*enumerate(texts), (None, "cc by"), (2, texts[2])]
    scanned = find_notices(add_conflicting_columns(documents(spark, rows)))
    actual = to_tuples(scanned, "text", "matches", "words")
    assert len(actual) == len(rows)
    for text, matches, passthrough in actual:
        occurrences = sorted((match["notice"], match["position"]) for match in matches)
        assert occurrences == brute_force_notice_matches(text)
        assert passthrough == "words" and all(
            0 < match["score"] <= 1 for match in matches
        )


def test_missing_rare_word_lowers_score_more_than_missing_common_word(spark):
    texts = [
        "the free gift licence",
        "the free gift",
        "free gift licence",
        *["the"] * 20,
    ]
    notices = [Notice("gift", "the [free gift] licence")]
    scanned = find_notices(documents(spark, enumerate(texts)), notices).filter(
        "doc_id < 3"
    )
    scores = [
        score for _, (score,) in to_sorted_tuples(scanned, "doc_id", "matches.score")
    ]
    full_match, without_rare, without_common = scores
    assert without_rare < without_common < full_match == 1


def test_license_scan_summarizes_each_document(spark, tmp_path):
    texts = [
        "Licensed under CC BY-NC 4.0, or the MIT License.",
        "All rights reserved.",
        None,
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_sorted_tuples(license_scan(spark, str(tmp_path))) == [
        (0, 11, 2, 2, 9, "cc-by,mit", "cc-by,cc-by-nc,mit", 1.0),
        (1, 3, 0, None, None, "", "reserved", 1.0),
        (2, 0, 0, None, None, "", "", 0.0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_notices(documents(spark, [])).isEmpty()


def test_notice_requires_key_phrase():
    with pytest.raises(ValueError, match="key phrases"):
        Notice("vague", "some words []")
