"""End-to-end pipeline tests with synthetic junk, duplicates, benchmark contamination and PII."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import documents, make_edge_case_rows, prose, words

BENCHMARK_ITEM = prose(30, "item")
GOOD_DOCS = [(n, prose(200, n)) for n in range(40)]
JUNK_DOCS = [(n, "### ".join(words(100, n))) for n in range(40, 60)]
INJECTED_DOCS = [
    (70, GOOD_DOCS[3][1]),
    (71, f"{prose(100, 71)} {BENCHMARK_ITEM} {prose(100, 72)}"),
    (72, f"{prose(200, 73)} jo@example.org"),
]


@pytest.fixture
def run(spark, tmp_path, target):
    def run_pipeline(rows):
        labels = [(n, int(n < 40)) for n in range(0, 60, 2)] + [
            (9000, 1),
            (9001, 1),
            (None, None),
        ]
        tables = {
            "documents": documents(spark, rows).withColumn("n_chars", F.length("text")),
            "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
            "benchmark": spark.createDataFrame(
                [(1, BENCHMARK_ITEM), (2, None)], "item_id long, text string"
            ),
        }
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        corpus_pipeline.run(spark, str(tmp_path), target)
        stage_dfs = [
            spark.read.parquet(f"{target}/{name}") for name, _ in corpus_pipeline.STAGES
        ]
        assert all(
            stage_df.dtypes == tables["documents"].dtypes for stage_df in stage_dfs[:-1]
        )
        return [stage_df.collect() for stage_df in stage_dfs]

    return run_pipeline


def test_pipeline_applies_every_stage(run):
    *filter_outputs, masked_rows, segments = run(
        GOOD_DOCS + JUNK_DOCS + INJECTED_DOCS + make_edge_case_rows()
    )
    high_quality_ids, deduplicated_ids, decontaminated_ids = (
        {row.doc_id for row in rows} & set(range(100)) for rows in filter_outputs
    )
    assert high_quality_ids == {*range(40), 70, 71, 72}
    assert (
        high_quality_ids - deduplicated_ids,
        deduplicated_ids - decontaminated_ids,
    ) == ({70}, {71})
    assert sum(row.doc_id == 9005 for row in masked_rows) == 2
    (pii_row,) = [row for row in masked_rows if row.doc_id == 72]
    assert pii_row.text.endswith(" <EMAIL>") and pii_row.n_chars == len(pii_row.text)
    assert {(row.doc_id, row.text) for row in masked_rows} >= set(GOOD_DOCS)
    assert (
        sum(segment.start == 0 for segment in segments)
        == len(masked_rows)
        == len(filter_outputs[-1])
    )


def test_pipeline_handles_empty_input(run):
    assert run([]) == [[]] * 5
