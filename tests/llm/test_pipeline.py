"""The corpus pipeline from documents to packed pieces, on small made-up rows."""

import random

import corpus_pipeline


def test_documents_keep_their_columns_through_all_stages(spark, tmp_path):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("vi", "gra", "so", "ha", "pre") for b in ("ne", "pe", "il", "lt", "ss", "mo")]
    passage = " ".join(f"exam{i}" for i in range(15))
    banner = "this banner line stands in very many documents"
    texts = [" ".join(rng.choices(words, k=80)) + f"\n{banner}" for _ in range(30)]
    texts += [texts[0].split("\n")[0].upper(), passage, "12 ²", None]
    rows = [(i, t, "en", "made up", len(t or ""), 0.5, i, 7) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score double, n_lines int, n_words int"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "score", "n_lines", "n_words"], name
    kept = docs.collect()
    assert sorted(r.doc_id for r in kept) == list(range(30))
    assert all((r.score, r.n_lines, r.n_words) == (0.5, r.doc_id, 7) for r in kept)
    assert [r.doc_id for r in kept if banner in r.text] == [29]
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == set(range(30))
