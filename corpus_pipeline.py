"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the folder of the corpus tables, and
processes the full output of the previous stage. All but the last return `COLUMNS`; other input
columns are ignored regardless of name. Every stage accepts empty input.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm.importance import select_quality
from candlemill.llm.line_dedup import drop_common_lines
from candlemill.llm.near_dedup import drop_near_duplicates
from candlemill.llm.packing import pack_documents
from candlemill.llm.queries import build_production_mix, read_table
from candlemill.llm.shingles import JaccardCriterion
from candlemill.llm.stages import run_stages
from candlemill.llm.tables import materialize
from candlemill.session import build_session

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling, targeting the documents marked high quality in `labels`.

    Null and empty texts count as neither high nor low quality. Duplicate rows are kept or dropped
    together.
    """
    resampled_df = select_quality(
        docs.select(*COLUMNS), read_table(spark, sf_dir, "labels")
    )
    return resampled_df.filter("selected").select(*COLUMNS)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines shared by five documents from all but the last, and recompute `n_chars`.

    Every row is kept, even if all its lines are removed. Null texts remain null.
    """
    cleaned_df = drop_common_lines(docs.select(*COLUMNS))
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% Jaccard similarity on 5-word shingles).

    Texts that are null or have no words never match and are kept. Identical rows are deduplicated.
    """
    return drop_near_duplicates(
        docs.select(*COLUMNS), JaccardCriterion(shingle_words=5, percent=80)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents, up to three times, to match the source weights.

    Rows are returned in mix order. A null source is treated as its own source; texts that are null
    or have no words are dropped.
    """
    docs = docs.select(*COLUMNS)
    return build_production_mix(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into one row per chunk with token ids and training step.

    A null or empty text produces only the end-of-document token.
    """
    chunks_df, steps_df = pack_documents(docs)
    return chunks_df.join(steps_df.select("sequence_id", "step"), "sequence_id")


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each intermediate result."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the stages into a folder, or go on where an earlier run into it stopped."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="shared folder for the result of every stage")
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("candlemill").setLevel(logging.INFO)
    with build_session() as spark:
        print(run_stages(spark, STAGES, args.corpus, args.output)["packing"])


if __name__ == "__main__":
    main()
