"""Detect licence notices using a positional index of their rarest words.

The first pass computes the document frequency of each word in the notices. The rarest words of each
key phrase are indexed by notice and position. In the second pass, each indexed word in a document
votes for the start position of its notice. Where all indexed words of a notice agree, its key
phrases are verified word by word. Both passes use native Spark expressions, and no text is
shuffled.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_remove,
    coalesce,
    exists,
    explode,
    flatten,
    floor,
    from_json,
    get,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillsift.llm.corpus import (
    ascii_lower,
    read_corpus,
    text_or_empty,
    unwrap_with_results,
)
from tillsift.llm.notices import WORD_SEPARATOR_PATTERN, NAMED_LICENSES, NOTICES, Notice

INDEXED_WORDS_PER_PHRASE = 2


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Add ``n_words`` and a ``matches`` array listing every notice occurrence in each row.

    Each match has the ``notice`` index, its ``label``, the zero-based word ``position`` of its
    first key phrase, and a ``score``: the IDF-weighted fraction of the notice's words found at
    their expected positions. Overlapping and tied matches are all reported.

    Null text has no words, and long texts are scanned in full. Duplicate rows are counted and
    returned individually, and empty input returns no rows. Other columns are preserved unless their
    names collide with a result column.
    """
    words = array_remove(
        split(ascii_lower(text_or_empty()), WORD_SEPARATOR_PATTERN), ""
    )
    rows = docs.select(struct("*").alias("row"), words.alias("words"))
    idf = _inverse_document_frequencies(
        rows, {word for n in notices for word in n.words}
    )
    indexed_positions = [_rarest_positions(notice, idf) for notice in notices]

    # Votes are encoded as start * len(notices) + notice, so that equal votes sort together.
    def get_notice_id(vote: Column) -> Column:
        return pmod(vote, len(notices)).cast("int")

    def has_all_votes(vote: Column, index: Column) -> Column:
        n_required = lit([len(positions) for positions in indexed_positions])[
            get_notice_id(vote)
        ]
        return get("votes", index + n_required - 1) == vote

    def verify(vote: Column) -> Column:
        template = _build_templates(notices, idf)[get_notice_id(vote)]
        return _verify_match(template, floor(vote / len(notices)).cast("int"))

    scanned = rows.withColumn(
        "votes", _candidate_votes(notices, indexed_positions)
    ).select(
        "row",
        size("words").cast("long").alias("n_words"),
        array_compact(transform(F.filter("votes", has_all_votes), verify)).alias(
            "matches"
        ),
    )
    return unwrap_with_results(scanned, "row", "n_words", "matches")


def _inverse_document_frequencies(
    docs: DataFrame, vocabulary: set[str]
) -> dict[str, float]:
    # Append an empty-string sentinel to every document to get the document count in the same pass.
    terms = array_append(array_intersect("words", lit(sorted(vocabulary))), "")
    counts = dict(
        docs.select(explode(terms).alias("word")).groupBy("word").count().collect()
    )
    n_documents = counts.get("", 0)
    return {
        w: 1 + math.log((1 + n_documents) / (1 + counts.get(w, 0))) for w in vocabulary
    }


def _rarest_positions(notice: Notice, idf: Mapping[str, float]) -> list[int]:
    words = notice.words
    return [
        position
        for phrase in notice.key_phrases
        for position in sorted(phrase, key=lambda p: -idf[words[p]])[
            :INDEXED_WORDS_PER_PHRASE
        ]
    ]


def _candidate_votes(
    notices: Sequence[Notice], indexed_positions: Sequence[Sequence[int]]
) -> Column:
    """Return the sorted votes for candidate notice start positions in a row's ``words``."""
    postings = defaultdict(list)
    for notice_id, (notice, positions) in enumerate(zip(notices, indexed_positions)):
        for position in positions:
            postings[notice.words[position]].append(notice_id - position * len(notices))
    index = _nested_literal(postings, "map<string, array<long>>")

    def get_word_votes(word: Column, word_position: Column) -> Column:
        base = word_position.cast("long") * len(notices)
        return when(
            word.isin(*postings), transform(index[word], lambda offset: base + offset)
        )

    return sort_array(flatten(array_compact(transform("words", get_word_votes))))


def _build_templates(notices: Sequence[Notice], idf: Mapping[str, float]) -> Column:
    def build_template(index: int, notice: Notice) -> dict:
        keys = {position for phrase in notice.key_phrases for position in phrase}
        terms = [
            {
                "word": word,
                "position": position,
                "weight": idf[word],
                "is_key": position in keys,
            }
            for position, word in enumerate(notice.words)
        ]
        weight = sum(term["weight"] for term in terms)
        return dict(
            notice=index, label=notice.label, lead=min(keys), weight=weight, terms=terms
        )

    return _nested_literal(
        [build_template(index, notice) for index, notice in enumerate(notices)],
        "array<struct<notice: int, label: string, lead: long, weight: double,"
        " terms: array<struct<word: string, position: int, weight: double, is_key: boolean>>>>",
    )


def _verify_match(template: Column, start: Column) -> Column:
    """Return the notice's match at word offset ``start``, or null if any key phrase is missing."""

    def is_missing(term: Column) -> Column:
        return ~get("words", start + term.position).eqNullSafe(term.word)

    missing_terms = F.filter(template.terms, is_missing)
    missing_weight = aggregate(
        missing_terms, lit(0.0), lambda acc, term: acc + term.weight
    )
    match = struct(
        template.notice.alias("notice"),
        template.label.alias("label"),
        (start + template.lead).alias("position"),
        (1 - missing_weight / template.weight).alias("score"),
    )
    return when(~exists(missing_terms, lambda term: term.is_key), match)


def _nested_literal(value: list | dict, schema: str) -> Column:
    """Build a nested literal from JSON. Spark parses it once, during query planning."""
    return from_json(lit(json.dumps(value)), schema)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, best score and a summary of ``NAMED_LICENSES`` matches."""

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    named_matches = F.filter(
        "matches", lambda match: match.notice < len(NAMED_LICENSES)
    )
    scanned = find_notices(read_corpus(spark, data_dir).select("doc_id", "text"))
    return scanned.withColumn("named", named_matches).select(
        "doc_id",
        "n_words",
        size("named").cast("long").alias("n_base"),
        array_min("named.position").alias("first_word"),
        array_max("named.position").alias("last_word"),
        format_labels("named").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )
