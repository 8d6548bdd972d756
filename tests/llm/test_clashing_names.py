"""Operators on tables whose further columns are named like the operators' own, or with a dot."""

from pyspark.sql import functions as F

from panelcast.llm import language_filter, main_text, mixing, near_copies, quality_model, quality_rules

NAMES = ["a.b", "c`d", "id", "label", "template", "host", "measures", "_bad_host", "bad_host", "order", "document", "size",
         "_mix_id", "_mix_hash", "page", "ngram", "name", "component"]


def with_names(df):
    for name in NAMES:
        df = df.withColumn(name, F.lit("mine"))
    return df


def test_documents_keep_their_columns(spark, documents):
    docs = with_names(documents)
    mixed = mixing.mix(docs, mixing.cycling_weights(docs))
    for result in (quality_rules.keep_good(docs), near_copies.keep_one_of_each(docs), mixed):
        assert result.columns == docs.columns
        rows = result.collect()
        assert rows and all(r["a.b"] == r["label"] == r["_bad_host"] == "mine" for r in rows)
    texts = {(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()}
    assert {(r.doc_id, r.text) for r in mixed.select("doc_id", "text").collect()} <= texts


def test_judging_and_learning(spark, documents):
    docs = with_names(documents)
    assert quality_rules.judge(docs).where("kept").count() == quality_rules.judge(documents).where("kept").count()
    labels = spark.createDataFrame([(1, 1), (4, 0)], "doc_id long, quality int")
    assert {r.label for r in quality_model.labelled_rows(docs, labels).collect()} == {0, 1}
    assert language_filter.fit(docs).languages == ["en"]


def test_pages(spark):
    pages = with_names(spark.createDataFrame([(1, "http://h.example/", "<p>Text</p>")], "page_id long, url string, html string"))
    assert [tuple(r) for r in main_text.extract(pages).collect()] == [(1, "http://h.example/", "Text")]
