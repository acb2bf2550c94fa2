"""Tests for the built-in reports and the pipeline on the sample corpus."""

import zlib
from collections import Counter
from functools import partial

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from candlemill.llm import queries, queries_sql
from candlemill.llm.tables import materialize
from candlemill.llm.tokenizing import read_vocabulary
from candlemill.session import run_concurrently
from candlemill.sources.inputs import input_path
from tests.building import frame
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

REFERENCE_SQL = {
    queries.line_dedup: queries_sql.LINE_DEDUP_SQL,
    queries.near_dedup: queries_sql.NEAR_DUPLICATE_GROUPS_SQL,
    queries.exact_top_k: queries_sql.TOP_INNER_PRODUCTS_SQL,
    queries.substring_dedup: queries_sql.SUBSTRING_DEDUP_SQL,
}
REPORTS = [
    *REFERENCE_SQL,
    queries.quality_resampling,
    queries.license_scan,
    queries.toxicity,
    queries.approximate_neighbours,
    queries.source_mixing,
    queries.packing,
]


@pytest.fixture(scope="module")
def sql(spark, sample_dir):
    """Yield a DuckDB query function with a view per corpus table, report and stage output."""

    def run_report(report) -> dict[str, pa.Table]:
        return {report.__name__: report(spark, sample_dir).toArrow()}

    def run_stages() -> dict[str, pa.Table]:
        docs = queries.read_table(spark, sample_dir, "documents")
        outputs = {}
        edge_cases = [
            (None,) * 5,
            (-1, "", None, None, None),
            *[(-2, "the of", None, None, None)] * 2,
        ]
        docs = with_conflicting_columns(
            docs.union(frame(edge_cases, docs.schema.toDDL()))
        )
        for name, stage in corpus_pipeline.STAGES:
            docs = materialize(stage(spark, docs, sample_dir))
            outputs[f"after_{name}"] = docs.toArrow()
        return outputs

    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "labels"):
            connection.read_parquet(input_path(sample_dir, name)).create_view(name)
        for tables in run_concurrently(
            spark, run_stages, *(partial(run_report, r) for r in REPORTS)
        ):
            for name, table in tables.items():
                connection.register(name, table)
        yield connection.sql


@pytest.mark.parametrize("report", REFERENCE_SQL)
def test_report_matches_reference_sql(sql, report):
    expected = sql(REFERENCE_SQL[report]).to_arrow_table()
    assert_same_rows(sql(f"from {report.__name__}").to_arrow_table(), expected)


def test_resampling_keeps_high_quality_documents_and_drops_most_others(sql):
    query = "select quality, avg(kept::int) from quality_resampling natural join labels group by all"
    retention_rates = dict(sql(query).fetchall())
    assert retention_rates[1] > 0.995 and retention_rates[0] < 0.1


def test_predicts_toxicity_on_held_out_documents(sql):
    rows = sql(
        "select doc_id, held_out, predicted, toxic from toxicity natural join labels"
    )
    confusion = Counter()
    for doc_id, held_out, predicted, toxic in rows.fetchall():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        confusion[toxic, predicted] += held_out
    assert confusion[1, 1] > confusion[1, 0] and confusion[0, 0] > 20 * confusion[0, 1]


def test_license_scan_counts_base_phrases(sql):
    pattern = "(?i)under the mit license|apache license, version 2|cc by-nc"
    columns = (
        f"n_base, len(regexp_extract_all(text, '{pattern}')), base_labels <> '', score"
    )
    rows = sql(f"select {columns} from license_scan natural join documents").fetchall()
    assert sum(row[0] for row in rows) > 5
    for actual, expected, has_label, score in rows:
        assert (actual, has_label) == (expected, expected > 0) and score >= has_label


def test_approximate_neighbour_recall_is_at_least_90_percent(sql):
    ((recall,),) = sql("""
        select avg((rank is not null)::int) from (
            select q.vec_id as query_id, v.vec_id
            from embeddings q join embeddings v on q.vec_id <> v.vec_id where q.vec_id % 50 = 0
            qualify row_number() over (partition by q.vec_id
                order by list_cosine_similarity(q.embedding, v.embedding) desc) <= 5
        ) natural left join approximate_neighbours
    """).fetchall()
    assert recall >= 0.9


def test_each_source_is_within_one_document_of_its_target(sql):
    deviation_query = "select abs(sum(taken) - max(target)) / max(size) from source_mixing group by source"
    assert max(sql(deviation_query).fetchall()) <= (1,)


def test_piece_checksums_match_the_tokenizer(sql):
    tokenizer = Tokenizer.from_str(read_vocabulary())
    pieces_expr = "list((start, length, ids_crc32) order by start)"
    rows = sql(
        f"select doc_id, text, {pieces_expr} from documents natural join packing group by all"
    )
    for _, text, pieces in rows.fetchall():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        assert sum(length for _, length, _ in pieces) == len(ids)
        assert all(
            zlib.crc32(ids[start : start + n]) == crc for start, n, crc in pieces
        )


def test_each_stage_consumes_previous_stage_output(sql):
    names = ["documents", *(f"after_{name}" for name, _ in corpus_pipeline.STAGES[:-1])]
    assert all(sql(f"from {name}").columns == corpus_pipeline.COLUMNS for name in names)
    raw, filtered, trimmed, deduplicated, mixed = (
        sql(f"select doc_id, text, n_chars from {name} where doc_id >= 0").fetchall()
        for name in names
    )
    assert (
        set(filtered) < set(raw)
        and set(deduplicated) < set(trimmed)
        and set(mixed) < set(deduplicated)
    )
    assert sorted(row[0] for row in trimmed) == sorted(row[0] for row in filtered)
    assert sum(len(row[1]) for row in trimmed) == sum(row[2] for row in trimmed)
    assert sum(row[2] for row in trimmed) < sum(row[2] for row in filtered)
    assert max(Counter(mixed).values()) in (2, 3)
    packed = sql("select doc_id from after_packing where start = 0").fetchall()
    assert Counter(packed) == Counter(sql("select doc_id from after_mixing").fetchall())


def test_pipeline_handles_empty_corpus(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        df = queries.read_table(spark, sample_dir, name)
        df.limit(0).write.parquet(input_path(str(tmp_path), name))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
