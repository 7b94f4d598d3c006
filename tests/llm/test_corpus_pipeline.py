"""The corpus pipeline keeps clean documents, drops junk and copies, and loses no kept text."""

import os
import random

import corpus_pipeline
from fleetlens.llm.texts import read_table


def test_stages_on_built_documents(spark):
    rng = random.Random(3)
    sentence = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(12)) + "."
    base = [sentence() for _ in range(20)]
    near = " ".join(base).split()
    near[7::50] = ["changed"] * 5  # 211 of 261 five-word shingles are shared
    texts = {1: " ".join(base), 2: " ".join(near), 3: " ".join(base), 4: sentence() + "\n" + sentence(), 5: "a b c", 6: None, 7: ""}
    docs = spark.createDataFrame([(i, t, "en", len(t or ""), "kept") for i, t in texts.items()], "doc_id long, text string, lang string, n_chars long, lost string")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), docs.schema)
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[1, 2, 3, 4], [1, 2, 3, 4], [1, 4], [1, 4]]
    assert all(r.text == texts[r.doc_id] and r.n_chars == len(r.text) and r.lost == "kept" for r in docs.collect())


def test_whole_run(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} <= {r.doc_id for r in read_table(spark, folder, "documents").collect()}
    assert packed.count() > 100


def test_repeated_rows_null_ids_and_long_texts(spark, tmp_path):
    rng = random.Random(14)
    sentence = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(12)) + "."
    texts = {i: " ".join(sentence() for _ in range(4)) for i in range(12)} | {12: "\n".join(sentence() for _ in range(9000))}
    rows = [(i, t, "en", "s", len(t)) for i, t in texts.items()] * 3 + [(None, sentence() + " " + sentence(), "en", None, 9)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    pieces = [(r.doc_id, r.piece) for r in packed]
    assert len(pieces) == len(set(pieces)) and {r.doc_id for r in packed} == {*texts, None}
    docs.limit(0).write.parquet(str(tmp_path / "none/documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).collect() == []
