import random

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    rng = random.Random(5)

    def prose(words=120):
        return " ".join(f"w{rng.randrange(5000)}" for _ in range(words))

    clean = {i: prose() for i in range(0, 200)}
    item = prose(40)
    # Made up: a near copy, a leaked test item, a card number, low quality, a null and an empty text.
    odd = {300: clean[0] + " end", 301: f"{prose()} {item} {prose()}", 302: f"{prose()} 4041894974608795", 303: "short", 304: None, 305: ""}
    bad = {i: prose().replace(" ", "*** ") for i in range(400, 600)}
    texts = clean | odd | bad
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i in clean), 0) for i in [*clean, *bad]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {*clean, 302}
    assert all(got[i].decoded == clean[i] for i in clean)
    assert "4041894974608795" not in got[302].decoded and got[302].decoded.startswith(odd[302][:-17])
