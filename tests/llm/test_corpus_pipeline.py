"""The steps from documents to tokens."""

import pyarrow as pa
import pytest

import corpus_pipeline

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_encoding_and_decoding_run_one_after_the_other(spark, documents):
    found = corpus_pipeline.tokens(spark, documents([(1, "two stone bridges"), (2, None)]), "")
    assert {r.doc_id: bytes(r.decoded) for r in found.collect()} == {1: b"two stone bridges", 2: b""}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1


@pytest.mark.parametrize("stage", [corpus_pipeline.known_language, corpus_pipeline.one_of_near_duplicates, corpus_pipeline.tokens])
def test_python_gets_long_texts_in_small_batches(spark, documents, stage):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    before = spark.conf.get(BATCH_BYTES)
    try:
        stage(spark, documents([(1, "two stone bridges")]), "")
        texts = spark.range(0, 80, 1, 1).selectExpr("id", "repeat('stone ', 20000) as text")
        found = [r["size"] for r in texts.mapInArrow(sizes, "size long").collect()]
    finally:
        spark.conf.set(BATCH_BYTES, before)
    assert sum(found) > 9_000_000
    assert max(found) < 3_000_000
