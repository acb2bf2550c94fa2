"""A checkpointed pipeline of corpus stages that can be resumed after an application failure."""

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from candlemill.llm.queries import read_table
from candlemill.sources.storage import VersionLog

log = logging.getLogger(__name__)

# Takes the session, the previous stage's output documents, and the corpus directory.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> dict[str, str]:
    """Apply named stages to `documents` and return each stage's Parquet output path.

    Each stage writes to a new subdirectory of `output_dir` and is complete once that subdirectory
    is committed to the version log. A rerun skips completed stages, and neither reads nor deletes
    the partial output of an interrupted one. Raises `ValueError` if `output_dir` was already used
    with a different corpus directory or different stages.
    """
    version_log = VersionLog(spark, output_dir)
    docs = read_table(spark, data_dir, "documents")
    paths = {}
    for version, (name, stage) in enumerate(stages, 1):
        if version > version_log.latest():
            stage_dir = f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, data_dir).write.parquet(
                f"{output_dir}/{stage_dir}", compression="zstd"
            )
            version_log.publish(
                version, {"stage": name, "corpus": data_dir, "folder": stage_dir}
            )
        commit = version_log.read(version)
        if (commit["stage"], commit["corpus"]) != (name, data_dir):
            raise ValueError(
                f"Stage {version} in {output_dir} is {commit['stage']} of {commit['corpus']}."
            )
        paths[name] = f"{output_dir}/{commit['folder']}"
        docs = spark.read.parquet(paths[name])
        log.info("%s left %d rows in %s", name, docs.count(), paths[name])
    return paths
