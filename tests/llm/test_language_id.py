"""Word labels against a sum over all label paths, and accuracy on texts that were not learned from."""

import itertools
import os

import numpy as np

from fleetlens.llm.language_id import fit, languages_job, marginals, predict


def test_marginals_are_exact():
    rng = np.random.default_rng(1)
    sizes, moves = np.array([3, 0, 5, 1]), rng.normal(size=(3, 3))
    scores = rng.normal(size=(9, 3)) * 2
    turns, counted = np.zeros((3, 3)), np.zeros((3, 3))
    got, at = marginals(scores, moves, sizes, turns), 0
    for n in sizes:
        want, pairs = np.zeros((n, 3)), np.zeros((3, 3))
        for path in itertools.product(range(3), repeat=int(n)) if n else []:
            weight = np.exp(sum(scores[at + i, k] for i, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
            want[range(n), path] += weight
            np.add.at(pairs, (path[:-1], path[1:]), weight)
        assert np.allclose(got[at:at + n], want / want.sum(axis=1, keepdims=True) if n else want)
        counted += pairs / max(want[:1].sum(), 1e-300)
        at += n
    assert np.allclose(turns, counted)


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = [r for r in languages_job(spark, folder).collect() if r.held_out]
    assert len(rows) > 150 and sum(r.lang_pred == truth[r.doc_id] for r in rows) > 0.97 * len(rows)


def test_switched_and_odd_texts(spark):
    english = "the house was near the river and the children played there with their mother every morning"
    german = "das haus stand nahe dem fluss und die kinder spielten dort jeden morgen mit ihrer mutter"
    tagger = fit([("en", english), ("de", german)] * 3)
    rows = spark.createDataFrame([(1, f"{english} {german}"), (2, german), (3, None), (4, ""), (5, "12 + 3"), (None, english.upper())], "doc_id long, text string")
    got = {r.doc_id: r for r in predict(rows.selectExpr("*", "'fr' as lang_pred"), tagger).collect()}
    assert [got[i].lang_pred for i in (2, 3, 4, 5, None)] == ["de", "und", "und", "und", "en"]
    assert got[1].switches == 1 and 0.4 < got[1].score < 0.7 and got[4].score == 0
    assert {r.lang_pred for r in predict(rows, fit([])).collect()} == {"und"}
    assert predict(rows.limit(0), tagger).collect() == []
