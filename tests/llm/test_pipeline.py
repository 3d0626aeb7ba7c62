import corpus_pipeline
from viewrec.llm.pages import extract_main_text
from viewrec.llm.repeats import find_repeats
from viewrec.llm.simhash import near_duplicates
from viewrec.workspace import materialize


def test_stages_hand_on_whole_rows(spark, odd_documents, sf_small):
    docs = odd_documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = materialize(stage(spark, docs, sf_small), "stage")
        assert kept.columns == odd_documents.columns, name
        docs = kept
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert pieces.where("start = 0").count() == docs.count() > 0


def test_ids_keep_all_digits(spark, large_ids, sf_small):
    ids = {r["doc_id"] for r in large_ids.collect()}
    docs = large_ids
    for name, stage in corpus_pipeline.STAGES[1:]:
        docs = stage(spark, docs, sf_small)
        assert {r["doc_id"] for r in docs.collect()} == ids, name
    assert {r["doc_id"] for r in find_repeats(large_ids).collect()} == ids
    assert {r["doc_id"] for r in near_duplicates(large_ids).collect()} == ids
    pages = large_ids.selectExpr("doc_id as page_id", "source as url", "text as html")
    assert {r["page_id"] for r in extract_main_text(pages).collect()} == ids


def test_empty_table_passes_every_stage(spark, no_documents, sf_small):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_documents, sf_small).collect() == [], name
