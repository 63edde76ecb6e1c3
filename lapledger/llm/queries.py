"""Queries that run each operator on a full corpus table with production settings and return a compact result."""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, lower, sha2, size

from lapledger.llm import corpus
from lapledger.llm.byte_bpe import Codec
from lapledger.llm.corpus import read_table
from lapledger.llm.exact_dedup import exact_groups
from lapledger.llm.html_extraction import extract_articles
from lapledger.llm.jaccard_join import JaccardJoin
from lapledger.llm.mixing import mix_sources
from lapledger.llm.quality_classifier import score_quality
from lapledger.llm.quality_rules import score_by_rules
from lapledger.llm.substring_dedup import remove_duplicate_substrings
from lapledger.llm.texts import get_offsets, sanitize_text
from lapledger.llm.token_records import TokenRecords
from lapledger.llm.toxicity import ToxicityModel
from lapledger.workspace import new_work_folder

END_OF_DOCUMENT = 2


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch in which each source's share of the text scales with the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"), corpus.source_weight())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, learnt from positive labels only."""
    scores = score_quality(
        read_table(spark, data_dir, "documents"),
        corpus.get_trusted_ids(spark, data_dir),
    )
    return _build_predictions(
        scores, corpus.is_held_out_for_quality(), corpus.QUALITY_THRESHOLD
    )


def token_record_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token records, then read back each record's location, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    records = TokenRecords(spark, new_work_folder(spark, "token-records"))
    records.write(
        docs, corpus.load_tokenizer(spark, corpus.TOKENIZER_FILE), END_OF_DOCUMENT
    )
    return records.digests()


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_articles(read_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars"), "path"
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at a Jaccard threshold of 0.8 on word 5-grams."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).classes()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, with supporting evidence."""
    docs = read_table(spark, data_dir, "documents")
    held_out = corpus.is_held_out_for_toxicity()
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _build_predictions(model.score(docs), held_out, corpus.TOXICITY_THRESHOLD)


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing all 50-byte substrings that occur in an earlier document."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded bytes, and the number of characters the tokens cover."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = corpus.load_tokenizer(spark, corpus.RANKS_FILE)
    schema = "struct<n_tokens: long, ids_sha256: string, decoded_sha256: string, n_chars: long>"
    digests = tokenizer.apply(_round_trip_digests, sanitize_text(), schema)
    return docs.select("doc_id", digests.alias("digests")).select("doc_id", "digests.*")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, ignoring ASCII case."""
    groups = exact_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents to keep: at least 50 words, at most half of them repeated, and a rule score of 0.5 or more."""
    scored, _ = score_by_rules(read_table(spark, data_dir, "documents"))
    base_failed = (col("n_words") < 50) | (
        100 * col("n_repeat_words") > 50 * col("n_words")
    )
    return scored.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & (col("quality") >= 0.5)).alias("kept"),
        "quality",
    )


def _build_predictions(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    return scores.select(
        "doc_id",
        coalesce(held_out, lit(False)).alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        *scores.drop("doc_id", "score").columns,
    )


def _round_trip_digests(codec: Codec, texts: pa.Array) -> pa.StructArray:
    token_ids, _, end_offsets = codec.encode_with_offsets(texts).flatten()
    columns = {
        "n_tokens": np.diff(get_offsets(token_ids)),
        "ids_sha256": [
            hashlib.sha256(serialized).hexdigest()
            for serialized in _serialize_token_ids(token_ids)
        ],
        "decoded_sha256": [
            hashlib.sha256(data).hexdigest()
            for data in codec.decode(token_ids).to_pylist()
        ],
        "n_chars": [
            offsets[-1].as_py() if len(offsets) else 0 for offsets in end_offsets
        ],
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _serialize_token_ids(token_ids: pa.ListArray) -> list[np.ndarray]:
    """Serialize each list of token ids as little-endian unsigned 32-bit integers."""
    return np.split(
        token_ids.flatten().to_numpy().astype("<u4"), get_offsets(token_ids)[1:-1]
    )
