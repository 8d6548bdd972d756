"""Filter interactions, language identification and hard negatives against plain versions."""

import math
import random
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from panelcast.llm import filter_audit, hard_negatives, language_filter, jobs
from tests.llm.conftest import DOCUMENTS, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failures(text: str) -> str:
    found = WORD.findall(text)
    checks = {"A": len(found) < 200, "B": 100 * len(set(found)) < 50 * len(found),
              "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}
    return "".join(k for k, v in checks.items() if v)


def plain_audit(rows, labels):
    """Apply the filters one after another, in every order, to lists of documents."""
    first = {}
    for r in rows:
        first[r.text or ""] = min(first.get(r.text or "", r.doc_id), r.doc_id)
    docs = [(r.lang or "", failures(r.text or "") + "E" * (r.doc_id > first[r.text or ""]), *labels.get(r.doc_id, (0, 0)))
            for r in rows]
    result = {}
    for part in {d[0] for d in docs}:
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[0] == part]
            gone = []
            for step, f in enumerate(order, start=1):
                out = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                result[part, "".join(order), step] = [
                    len(left), len(out), sum(f in d[1] for d in gone), sum(d[0] == part and d[1] == f for d in docs),
                    sum(d[2] for d in out), sum(d[3] for d in out)]
                gone += out
                shapley[f] += len(out)
        for (p, order, step), figures in result.items():
            if p == part:
                figures.append(shapley[order[step - 1]])
    return {k: tuple(v) for k, v in result.items()}


def test_filter_audit_equals_applying_the_filters(spark, documents):
    long = " ".join(words(5, 300))
    more = [(100 + i, t, "de", None, None, "", "") for i, t in enumerate([long, long, long + " #", long.upper(), "ab " * 400])]
    docs = documents.unionByName(spark.createDataFrame(more, DOCUMENTS)).withColumn("failed", F.lit(7)).withColumn("a.b", F.lit(1))
    marks = {i: (i % 2, int(i % 5 == 0)) for i in range(1, 103)}
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()] + [(2, 0, None), (900, 1, 1)], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:]
           for r in filter_audit.audit(filter_audit.judged_documents(docs, labels), "ABCDE").collect()}
    assert got == plain_audit(docs.collect(), marks)
    assert len(got) == 3 * 600


def test_filter_audit_of_nothing(spark, no_documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.judged_documents(no_documents, labels), "ABCDE").count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 5])
def test_least_squares_give_shapley_values(n):
    """The solution equals the average of marginal removals over all orders."""
    r = random.Random(n)
    value = [0] + [r.randint(0, 1000) for _ in range(2 ** n - 1)]
    expected = [0] * n
    for order in permutations(range(n)):
        before = 0
        for i in order:
            expected[i] += value[before | 1 << i] - value[before]
            before |= 1 << i
    assert [sum(w * v for w, v in zip(row, value)) for row in filter_audit.kernel_weights(n)] == expected


def made_up_language(letters: str, seed: int, n: int) -> list[str]:
    """Texts from a small invented vocabulary of the given letters."""
    r = random.Random(seed)
    vocabulary = ["".join(r.choices(letters, k=r.randint(1, 6))) for _ in range(80)]
    return [" ".join(r.choices(vocabulary, k=r.randint(4, 60))).capitalize() + "." for _ in range(n)]


def test_languages_are_told_apart(spark):
    texts = {"aa": made_up_language("abcdefg", 1, 90), "bb": made_up_language("cdefghéß", 2, 60), "日": made_up_language("日本語中文", 3, 30)}
    rows = [(t, name) for name, some in texts.items() for t in some]
    odd = [(None, "aa"), ("", "bb"), ("12 !", "aa"), (rows[0][0], None), ("x" * 300_000, None)]
    docs = spark.createDataFrame([(i, *r, "c") for i, r in enumerate(rows + odd)], "doc_id long, text string, lang string, ngram string")
    model = language_filter.fit(docs.where("doc_id % 3 != 1"))
    assert model.languages == ["aa", "bb", "日"]
    got = {r.doc_id: r for r in docs.select("doc_id", "lang", "text", model.predict(F.col("text")).alias("p")).collect()}
    held = [r for i, r in got.items() if i % 3 == 1 and i < len(rows)]
    assert sum(r.p.lang_pred == r.lang for r in held) >= 0.98 * len(held)
    assert all(0 <= r.p.score <= 1 for r in got.values())
    n = len(rows)
    assert [tuple(got[n + i].p) for i in range(3)] == [("und", 0.0)] * 3
    assert got[n + 3].p == got[0].p and got[n + 4].p.lang_pred in texts


def test_language_labels_outside_the_training_rows_change_nothing(spark):
    texts = made_up_language("abcdefg", 1, 60) + made_up_language("cdefghéß", 2, 60)
    rows = [(i, t, "aa" if i < 60 else "bb") for i, t in enumerate(texts)]
    swapped = [(i, t, name if i % 3 else "bb") for i, t, name in rows]
    results = []
    for some in (rows, swapped):
        docs = spark.createDataFrame(some, "doc_id long, text string, lang string")
        model = language_filter.fit(docs.where("doc_id % 3 != 0"))
        results.append(docs.select("doc_id", model.predict(F.col("text")).alias("p")).orderBy("doc_id").collect())
    assert results[0] == results[1]


def test_language_filter_without_anything_to_learn(spark, no_documents):
    model = language_filter.fit(no_documents)
    one = spark.createDataFrame([("a word",)], "text string")
    assert tuple(one.select(model.predict(F.col("text")).alias("p")).first().p) == ("und", 0.0)


def test_filter_returns_all_languages_of_an_ngram():
    hashes, _ = language_filter.ngram_hashes(["Only these", None, "few words"])
    table = __import__("numpy").zeros(language_filter.SLOTS, dtype="uint64")
    for k in range(language_filter.PROBES):
        table[language_filter.slots_of(hashes, k)] |= 5
    found, total = language_filter.LanguageFilter(["x", "y", "z"], [table]).counts(["these WORDS", "Zürich"])
    assert total[0] == found[0][0] == found[0][2] and found[0][1] == 0 and found[1][0] < 1


def plain_negatives(rows):
    """Score every pair and sort."""
    vectors = {}
    for i, x, label in rows:
        if i is None or label is None or x is None or any(c is None or not math.isfinite(c) for c in x):
            continue
        vectors.setdefault(i, (label, [math.floor(256 * c) for c in x]))
        vectors[i] = min(vectors[i], (label, [math.floor(256 * c) for c in x]))
    result = set()
    for a, (label, x) in vectors.items():
        if a % 10:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, other) for i, (other, y) in vectors.items() if i != a)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score]
            result |= {(a, positive, k, i, -score, -s) for k, (s, i, _) in enumerate(fitting[:10], start=1)}
    return result


def test_hard_negatives_equal_scoring_all_pairs(spark, monkeypatch):
    r = random.Random(4)
    centres = [[r.gauss(0, 0.2) for _ in range(19)] for _ in range(4)]
    rows = [(i, [c + r.gauss(0, 0.05) for c in centres[i % 4]], r.randint(0, 2)) for i in range(400)]
    rows += [(i, rows[3][1], 1) for i in range(400, 460)] + [rows[10], rows[20]]
    rows += [(500, None, 1), (510, [0.1] * 19, None), (520, [math.nan] * 19, 1), (530, [math.inf, 1.0], 1), (540, [None, 1.0], 1),
             (550, [], 1), (560, [0.5] * 7, 0), (570, [3000.0] + [0.1] * 18, 2), (571, [2900.0], 2), (572, [2000.0], 1)]
    table = spark.createDataFrame([(*x, 1.0) for x in rows], "vec_id long, embedding array<double>, label int, vector double").repartition(5)
    summarised = hard_negatives.summarised(table, "vec_id", F.col("label"), F.col("embedding"))
    got = hard_negatives.mine(summarised, F.col("id") % 10 == 0, block_anchors=30).collect()
    assert len(got) == len({tuple(x) for x in got}) and {tuple(x) for x in got} == plain_negatives(rows)


def test_hard_negatives_of_nothing(spark):
    table = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    rows = hard_negatives.summarised(table, "vec_id", F.col("label"), F.col("embedding"))
    assert hard_negatives.mine(rows, F.lit(True)).count() == 0


def test_jobs_return_a_row_per_document(spark, tmp_path, documents, no_documents):
    for name, docs in (("some", documents), ("none", no_documents)):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        assert jobs.document_languages(spark, f"{tmp_path}/{name}").count() == docs.count()
