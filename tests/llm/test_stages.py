"""Tests for interrupting and resuming a multi-stage pipeline."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from candlemill.llm.stages import run_stages


def even(spark, docs, data_dir):
    return docs.filter("doc_id % 2 = 0")


def late(spark, docs, data_dir):
    return docs.filter("doc_id > 4")


def nothing(spark, docs, data_dir):
    return docs.filter("doc_id < 0")


def stopping(spark, docs, data_dir):
    return docs.withColumn("text", F.raise_error("stopped").cast("string"))


@pytest.fixture
def corpus(spark, tmp_path) -> str:
    spark.range(10).toDF("doc_id").write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def ids(spark, path: str) -> list[int]:
    return sorted(row.doc_id for row in spark.read.parquet(path).collect())


def test_failed_pipeline_resumes_after_last_completed_stage(spark, corpus, output):
    with pytest.raises(SparkRuntimeException, match="stopped"):
        run_stages(spark, [("first", even), ("second", stopping)], corpus, output)
    paths = run_stages(spark, [("first", stopping), ("second", late)], corpus, output)
    assert [ids(spark, path) for path in paths.values()] == [[0, 2, 4, 6, 8], [6, 8]]


def test_handles_empty_stage_output(spark, corpus, output):
    paths = run_stages(spark, [("first", nothing), ("second", even)], corpus, output)
    assert ids(spark, paths["second"]) == []


def test_rejects_existing_output_from_different_pipeline(spark, corpus, output):
    run_stages(spark, [("even", even)], corpus, output)
    with pytest.raises(ValueError, match="is even of"):
        run_stages(spark, [("late", late)], corpus, output)
