"""The corpus pipeline from documents to packed sequences, on odd texts."""


import corpus_pipeline
from pyspark.sql import functions as F
from tests.llm.conftest import DOCUMENTS, words


def test_every_stage_takes_effect(spark, tmp_path, documents):
    """Made-up prose with an exact copy, a near copy and a text too short to keep."""
    prose = [" ".join(words(1000 + i, 80)) for i in range(40)]
    rows = [(100 + i, t, "en", f"s{i % 2}", None, "", "") for i, t in enumerate(prose)]
    near = prose[1].split()
    capitals = str.maketrans("abcde", "ABCDE")
    rows += [(200, prose[0].translate(capitals), "en", "s0", None, "", ""), (201, " ".join([*near[:-1], "changed"]), "en", "s1", None, "", ""),
             (202, "too short", "en", "s0", None, "", "")]
    table = documents.unionByName(spark.createDataFrame(rows, DOCUMENTS)).withColumn("a.b", F.lit(1))
    table.write.parquet(f"{tmp_path}/documents.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "exact copies", "near copies", "source mixture", "packing"]
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    found = {p.doc_id for p in pieces}
    assert 202 not in found and len(found & {100, 200}) <= 1 and len(found & {101, 201}) <= 1
    assert len(found & set(range(102, 140))) >= 19  # the lighter source is taken in part
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0) and p.length > 0
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 1024


def test_pipeline_of_nothing(spark, tmp_path, no_documents):
    no_documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
