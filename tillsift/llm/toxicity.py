"""Score texts for toxicity with a linear classifier on character n-grams.

Each feature is an n-gram's sublinear term frequency, scaled by its naive Bayes log-count ratio and
fed to a logistic regression (Wang and Manning, "Baselines and Bigrams", 2012). Executors count the
training n-grams in two passes: by hash bucket to find candidates, then exactly. Only the most
discriminative n-grams become features, so the model is small and scoring needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    crc32,
    desc,
    explode,
    lit,
    struct,
    xxhash64,
)

from tillsift.llm import ngrams
from tillsift.llm.corpus import read_corpus, text_bytes, unwrap_with_results
from tillsift.llm.workers import (
    SLICE_BYTES,
    SMALL_BATCHES,
    flat_map_rows,
    iter_row_slices,
    ship_package,
    slice_batches,
)
from tillsift.runtime.scratch import materialize, scratch_scope
from tillsift.runtime.session import preferring

MAX_EXAMPLES = 40_000
N_FEATURES = 4_096
THRESHOLD = 0.5
FOLDS = 5

# Each counting task emits counts for all buckets, split into STRIPS shards for aggregation.
COUNTING_TASKS = 12
STRIPS = 64


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: sorted n-gram hashes, weights scaled by log-count ratio, and an intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a toxicity ``score`` from 0 to 1 and a ``predicted`` label, 1 if the score is >= 0.5.

        The score depends only on ``text``, so duplicate texts score the same. Null or empty texts
        are scored on the intercept alone, and long texts are not truncated. Empty input returns no
        rows. Other columns are preserved unless an output column has the same name.
        """
        scored = docs.select(struct("*").alias("row"), self._score(docs).alias("score"))
        scored = scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))
        return unwrap_with_results(scored, "row", "score", "predicted")

    def without_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out rows predicted to be toxic, preserving the input schema."""
        return docs.filter(self._score(docs) < THRESHOLD)

    def _score(self, docs: DataFrame) -> Column:
        ship_package(docs.sparkSession)

        @arrow_udf("double")
        def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            mask = ngrams.bucket_mask([ngrams.bucket(self.features)])
            for texts in batches:
                ngram_counts = (
                    ngrams.count_ngrams(text.as_py(), mask) for text in texts
                )
                vectors = (
                    ngrams.feature_vector(self.features, *counts)
                    for counts in ngram_counts
                )
                dot_products = np.array(
                    [self.weights[indices] @ values for indices, values in vectors]
                )
                yield pa.array(ngrams.sigmoid(self.intercept + dot_products))

        return predict_probability(text_bytes())


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_features: int = N_FEATURES,
) -> ToxicityModel:
    """Train a model on the texts in ``docs`` that have a ``toxic`` label in ``labels``.

    At most ``max_examples`` labelled ids are sampled by hash, as the final fit collects their
    sparse feature vectors to the driver. Null ids and labels other than 0 and 1 are ignored.
    Examples are deduplicated by id and by text, and are toxic if any duplicate is labelled toxic.
    If there are no toxic examples, the model never predicts toxic.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with scratch_scope(spark), preferring(spark, SMALL_BATCHES):
        examples = materialize(
            _build_training_examples(docs, labels, max_examples), "examples"
        )
        candidate_buckets, class_totals = _select_top_buckets(examples, 2 * n_features)
        ngram_counts = materialize(_tallies(examples, candidate_buckets), "tallies")
        hashes, counts = _count_ngrams_by_class(ngram_counts)
        top_indices = ngrams.select_top_features(counts, class_totals, n_features)
        vectors, targets = _build_feature_vectors(ngram_counts, hashes[top_indices])

    ratios = ngrams.log_count_ratios(counts[:, top_indices], class_totals)
    weights, intercept = ngrams.fit_logistic(vectors, ratios, targets)
    return ToxicityModel(hashes[top_indices], weights * ratios, intercept)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    toxic = F.max("toxic").alias("toxic")
    text = F.max("text").alias("text")
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        col("toxic").isin(0, 1)
    )
    sample = (
        valid_labels.groupBy("doc_id")
        .agg(toxic)
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", text_bytes()).join(
        broadcast(sample), "doc_id"
    )
    deduped_by_id = labelled_docs.groupBy("doc_id").agg(toxic, text)
    return deduped_by_id.groupBy(xxhash64("text").alias("key")).agg(toxic, text)


def _select_top_buckets(examples: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``n`` most discriminative hash buckets and the class totals over all buckets."""

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, ngrams.BUCKETS), np.int32)
        for rows in iter_row_slices(batches):
            for toxic, text in rows:
                # NumPy increments a duplicate index only once, so this is a document frequency.
                counts[toxic][ngrams.get_ngram_buckets(text)] += 1
        class_totals = counts.sum(axis=1)
        for shard_id, shard in enumerate(np.hsplit(counts, STRIPS)):
            yield pa.record_batch(
                {
                    "strip": [shard_id],
                    "counts": [shard.tobytes()],
                    "masses": [class_totals],
                }
            )

    def select_top_in_shard(partials: pa.Table) -> pa.Table:
        counts = sum(
            np.frombuffer(blob.as_buffer(), np.int32) for blob in partials["counts"]
        )
        counts = counts.reshape(2, -1)
        class_totals = np.sum(partials["masses"].to_pylist(), axis=0) + 1
        top_indices = ngrams.select_top_features(counts, class_totals, n)
        return pa.table(
            {
                "bucket": partials["strip"][0].as_py() * counts.shape[1] + top_indices,
                "departure": ngrams.g_test_scores(counts[:, top_indices], class_totals),
                "masses": [class_totals] * len(top_indices),
            }
        )

    top_buckets = (
        examples.select("toxic", "text")
        .coalesce(COUNTING_TASKS)
        .mapInArrow(count_buckets, "strip long, counts binary, masses array<long>")
        .groupBy("strip")
        .applyInArrow(
            select_top_in_shard, "bucket long, departure double, masses array<long>"
        )
        .orderBy(desc("departure"), "bucket")
        .take(n)
    )
    class_totals = top_buckets[0].masses if top_buckets else [1, 1]
    return np.array([row.bucket for row in top_buckets], np.int64), np.array(
        class_totals
    )


def _tallies(examples: DataFrame, buckets: np.ndarray) -> DataFrame:
    """Return each example's ``ngrams`` and their ``counts``, restricted to the given buckets."""

    def add_ngram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask = ngrams.bucket_mask([buckets])
        for batch in slice_batches(batches, SLICE_BYTES):
            hashes, counts = zip(
                *(ngrams.count_ngrams(text, mask) for text in batch["text"].to_pylist())
            )
            labels = batch.drop_columns("text")
            yield labels.append_column("ngrams", hashes).append_column("counts", counts)

    return examples.mapInArrow(
        add_ngram_counts, "key long, toxic int, ngrams array<long>, counts array<long>"
    )


def _count_ngrams_by_class(ngram_counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes (at most 1,024 per bucket) and their document counts by class."""
    class_counts = (
        ngram_counts.select(explode("ngrams").alias("ngram"), "toxic")
        .groupBy("ngram")
        .agg(*(count_if(col("toxic") == label) for label in (0, 1)))
    )
    hashes, *counts = map(np.asarray, class_counts.toArrow().sort_by("ngram").columns)
    return hashes, np.stack(counts)


def _build_feature_vectors(
    ngram_counts: DataFrame, features: np.ndarray
) -> tuple[list, np.ndarray]:
    """Collect the examples' sparse feature vectors and labels in a deterministic order."""
    entry_dtype = np.dtype(
        [("place", np.min_scalar_type(len(features))), ("value", np.float16)]
    )

    def vectorize(
        key: int, toxic: int, *hashes_and_counts: list[int]
    ) -> Iterator[tuple]:
        indices_and_values = ngrams.feature_vector(
            features, *map(np.array, hashes_and_counts)
        )
        yield key, toxic, np.rec.fromarrays(indices_and_values, entry_dtype).tobytes()

    rows = sorted(
        flat_map_rows(
            ngram_counts, vectorize, "key long, toxic int, vector binary"
        ).collect()
    )
    return [np.frombuffer(row.vector, entry_dtype) for row in rows], np.array(
        [row.toxic for row in rows]
    )


def is_held_out() -> Column:
    """Return whether a row's id is in the 20% holdout set reserved for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(False))


def train_corpus_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a model on the labelled documents in ``data_dir``, excluding the holdout set."""
    labels = read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    return train(read_corpus(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and flag whether its label was held out from training."""
    scored = train_corpus_model(spark, data_dir).score(read_corpus(spark, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
