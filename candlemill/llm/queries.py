"""Predefined reports that run each operator with production settings on Parquet tables.

The data directory contains `documents`, `embeddings` and `labels` (`doc_id`, `quality`, `toxic`).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm.importance import select_quality
from candlemill.llm.licenses import scan_licenses
from candlemill.llm.line_dedup import drop_common_lines
from candlemill.llm.mixing import MixResult, cyclic_weights, mix_sources
from candlemill.llm.near_dedup import near_duplicate_groups
from candlemill.llm.norm_buckets import top_inner_products
from candlemill.llm.packing import pack_documents
from candlemill.llm.projection_forest import build_forest, nearest_neighbours
from candlemill.llm.shingles import JaccardCriterion
from candlemill.llm.substring_dedup import remove_duplicate_substrings
from candlemill.llm.toxicity import fit_toxicity, score_toxicity
from candlemill.sources.inputs import input_path

# The license report counts exact matches of these phrases.
BASE_PHRASES = ["under the mit license", "apache license version 2", "cc by nc"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(input_path(data_dir, name))


def build_production_mix(docs: DataFrame) -> MixResult:
    """Mix sources with weights 1, 2, 3, 1, ... to the corpus word count, for up to 3 epochs."""
    return mix_sources(docs, cyclic_weights([1, 2, 3]), budget_share=1.0, max_epochs=3)


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether resampling selects it."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return select_quality(docs, labels).select(
        "doc_id", "log_weight", "draw", F.col("selected").alias("kept")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after deduplicating lines of 40+ characters found in 5+ documents."""
    cleaned = drop_common_lines(
        read_table(spark, data_dir, "documents"), min_chars=40, min_docs=5
    )
    n_dropped = F.size("dropped_lines").cast("long").alias("n_dropped")
    return cleaned.select("doc_id", "n_lines", n_dropped, _kept_sha256())


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact `BASE_PHRASES` matches, license labels and best similarity."""

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")

    notices = F.col("notices")
    base_matches = F.filter(
        notices, lambda notice: (notice.edits == 0) & notice.phrase.isin(BASE_PHRASES)
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(notices).alias("labels"),
        F.coalesce(F.array_max(notices["similarity"]), F.lit(0.0)).alias("score"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of 20% of the ids from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 5 approximate cosine neighbours for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_forest(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words `build_production_mix` samples from each document."""
    shares = build_production_mix(read_table(spark, data_dir, "documents")).shares
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return shares.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 80% Jaccard similarity of 4-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, JaccardCriterion(shingle_words=4, percent=80))


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner products for each quantized embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors, vectors.filter("vec_id % 20 = 0"), k=20, scale=64
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 1024 tokens; report each piece's position and step."""
    pieces, steps = pack_documents(read_table(spark, data_dir, "documents"))
    with_checksums = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids", "tier")
    source_cols = ["doc_id", "start", "length"]
    position_cols = ["sequence_id", "offset", "tier", "step"]
    return with_checksums.join(steps, "sequence_id").select(
        *source_cols, "ids_crc32", "doc_tokens", *position_cols
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all duplicated 35-word windows."""
    cleaned = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window=35
    )
    return cleaned.select("doc_id", "n_words", "n_removed", _kept_sha256())


def _kept_sha256() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
