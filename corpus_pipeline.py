"""Turn raw documents into training tokens: filter by quality, deduplicate, mix and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.mixing import mix_documents, number_copies
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.pieces import encode_and_verify, load_piece_model
from tallyhouse.llm.quality import filter_by_quality_score, train_quality_model
from tallyhouse.llm.queries import MIX_RECIPE, QUALITY_THRESHOLD
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels table and drop low-scoring documents.

    Null text is scored as empty text. If there are no usable labels, all documents are kept.
    """
    model = train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return filter_by_quality_score(docs, model, QUALITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Documents are linked at 80% five-word shingle similarity. Those with null or blank text are
    not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to approximate each source's target word share.

    A null source is treated as a separate source. Null and blank texts are dropped.
    """
    return mix_documents(docs, MIX_RECIPE)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``copy``, ``n_pieces``, ``lossless`` and ``pieces``.

    Copies of an upsampled document are numbered from 0, so each gets its own segmentation.
    Null or empty text produces no pieces.
    """
    return encode_and_verify(
        number_copies(docs), load_piece_model(), key=["doc_id", "copy"]
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output as Parquet.

    Rows without a ``doc_id`` are dropped. Empty input produces empty output at every stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
