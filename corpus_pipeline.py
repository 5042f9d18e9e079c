"""Corpus pipeline from raw documents to training sequences: quality filtering, exact dedup, near dedup, packing.

Each stage consumes the previous stage's output. That output is checkpointed as Parquet in the cluster's shared
directory, so losing an executor never recomputes an earlier stage. Edge cases follow the underlying operators: null or
empty text is dropped by the first stage, very long text is read whole and packed in multiple chunks, thresholds are
inclusive (a tie keeps a document or links a pair), deduplication of texts and repeated rows keeps the smallest id,
extra columns pass through until packing, and an empty table produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenstep.llm import exact_dedup, jaccard, packing, quality
from evenstep.llm.frames import store
from evenstep.llm.queries import (
    END_ID,
    PACKING_TOKENIZER,
    SEQUENCE_LENGTH,
    read_documents,
    resolve_tokenizer_path,
)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate and non-prose lines, and drop documents that are short, repetitive or lose too much text."""
    return quality.clean_documents(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the document with the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(
        docs, jaccard.Similarity(shingle_words=5, threshold=0.8)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into sequences whose lengths are powers of two."""
    sequences = packing.pack_documents(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        END_ID,
        SEQUENCE_LENGTH,
        by_word=True,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return sequences.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "slot",
        "ids",
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training sequences."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
