"""Build shuffled token sequences from raw documents: quality filter, exact and near deduplication, mixing, tokenization.

Every stage takes the Spark session, the previous stage's output, and the data directory. All but the last preserve
their input columns, regardless of name. Null text is treated as empty, long text is not truncated, and empty input
produces empty output. See the individual operators for how ties, duplicate rows and null IDs are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from lapledger.llm import corpus
from lapledger.llm.exact_dedup import drop_exact_copies
from lapledger.llm.jaccard_join import drop_near_duplicates
from lapledger.llm.mixing import mix_sources
from lapledger.llm.quality_classifier import filter_by_quality_score
from lapledger.llm.texts import limit_arrow_batch_size
from lapledger.workspace import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on ``docs`` and the trusted documents in ``sf_dir``."""
    return filter_by_quality_score(
        docs, corpus.get_trusted_ids(spark, sf_dir), corpus.QUALITY_THRESHOLD
    )


def dedup_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, ignoring ASCII case and keeping the document with the largest ID."""
    return drop_exact_copies(docs)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at a Jaccard similarity threshold of 0.8 and keep the smallest ID per cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch using the target source weights. Documents sampled repeatedly keep their original ID."""
    return mix_sources(docs, corpus.source_weight(), numbered=False)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``source``, token ``ids``, ``n_tokens`` and a round-trip check flag."""
    limit_arrow_batch_size(spark)
    tokens = corpus.load_tokenizer(spark, corpus.RANKS_FILE).encode_verified("text")
    encoded_df = docs.select("doc_id", "source", tokens.alias("tokens")).select(
        "doc_id", "source", "tokens.*"
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", dedup_exactly),
    ("ngram_jaccard_join", dedup_near_copies),
    ("source_mixing", mix),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
