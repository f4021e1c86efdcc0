import os

from armfold.llm.bpe import decode_documents
from armfold.llm.common import read_table
from corpus_pipeline import STAGES, run


def test_each_stage_keeps_rows_of_its_input(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    columns = docs.columns
    assert set(os.listdir(sf001)) >= {"labels.parquet", "benchmark.parquet"}
    for _, stage in STAGES[:-1]:
        kept = stage(spark, docs, sf001).cache()
        assert kept.columns == columns
        assert 0 < kept.count() <= docs.count()
        assert kept.join(docs, "doc_id", "left_anti").isEmpty()
        docs = kept


def test_result_decodes_to_its_text(spark, sf001):
    rows = decode_documents(run(spark, sf001)).collect()
    assert rows
    assert all(bytes(r.decoded).decode() == (r.text or "") for r in rows)
