"""Document quality classification using boosted trees on text statistics."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col

from tallyhouse.functions.draws import SeededRandom
from tallyhouse.llm.arrays import to_list_array, to_padded_matrix, slice_batches
from tallyhouse.llm.boosted_trees import BoostingSettings, FlatForest, fit_forest
from tallyhouse.llm.tables import select_texts
from tallyhouse.llm.text_statistics import STATISTICS, compute_text_statistics

# Sampled ids are broadcast and the model is fitted in driver memory: about 20 MB at this size.
MAX_TRAINING_ROWS = 200_000


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingSettings = BoostingSettings(),
    seed: int = 0,
) -> FlatForest:
    """Train a classifier to predict ``labels.quality`` (0 or 1, joined on ``doc_id``) from text.

    If there are more than ``max_training_rows`` labelled documents, a seeded uniform sample of
    about that size, and never larger, is used. Null or non-binary labels and labels with no
    matching document are ignored. Conflicting labels resolve to 1, and duplicate rows count once.
    With no valid labels, the model always predicts 0.5.
    """
    texts = select_texts(documents)
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").cast("double").alias("label"))
        .join(texts.select("doc_id"), "doc_id", "semi")
    )
    random_value = SeededRandom(seed, "doc_id").uniform("training")
    fraction = max_training_rows / max(1, valid_labels.count())
    sample = (
        valid_labels.filter(random_value < fraction)
        .orderBy(random_value, "doc_id")
        .limit(max_training_rows)
    )
    examples = (
        texts.join(broadcast(sample), "doc_id")
        .mapInArrow(
            _extract_features, "doc_id bigint, label double, statistics array<float>"
        )
        .groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = to_padded_matrix(examples["statistics"], len(STATISTICS))
    return fit_forest(features, examples["label"].to_numpy(), settings)


def score_quality(documents: DataFrame, model: FlatForest) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of high quality, without a shuffle.

    The score depends only on the full text, so identical texts get identical scores. Null text is
    treated as empty, duplicate rows are each scored, and rows with a null id are dropped.
    """
    return select_texts(documents).select(
        "doc_id", _quality_score_column(model).alias("score")
    )


def filter_by_quality_score(
    documents: DataFrame, model: FlatForest, threshold: float
) -> DataFrame:
    """Keep rows whose ``score_quality`` score is at least ``threshold``, preserving all columns."""
    return documents.filter(
        col("doc_id").isNotNull() & (_quality_score_column(model) >= threshold)
    )


def _quality_score_column(model: FlatForest) -> Column:
    def score(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts.fill_null("")})])
        scores = [
            model.probabilities(compute_text_statistics(batch["text"]))
            for batch in batches
        ]
        return pa.chunked_array(scores, pa.float64()).combine_chunks()

    return arrow_udf(score, "double")("text")


def _extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        features = to_list_array(compute_text_statistics(batch["text"]))
        yield batch.drop_columns("text").append_column("statistics", features)
