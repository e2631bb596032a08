"""The whole corpus pipeline over small tables with odd rows. All texts are made up for the tests."""

import random

import corpus_pipeline


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    pick = random.Random(8)
    words = [f"word{i}" for i in range(300)]
    item = " ".join(pick.choices(words, k=40))
    good = [" ".join(pick.choices(words, k=80)) + "." for _ in range(60)]
    leaked = f"{good[0][:100]} {item} {good[1][:100]}"
    junk = [" ".join(f"{w.upper()}!!" for w in pick.choices(words, k=80)) for _ in range(30)]
    texts = [*good, *good[:5], leaked, *junk, None, ""]
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)] + [(None, " ".join(pick.choices(words, k=90)), None, None, None)]
    labels = [(i, int(i < 66), 0) for i in range(96)]
    for name, data, schema in (
        ("documents", rows, "doc_id long, text string, lang string, source string, n_chars long"),
        ("labels", labels, "doc_id long, quality int, toxic int"),
        ("benchmark", [(1, item), (2, None)], "item_id long, text string"),
    ):
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert set(found) & set(range(60)) == set(range(60)), "a clean document is lost"
    assert not set(found) & {*range(60, 65), 65}, "a copy or a leaked document stays"
    assert len(set(found) & set(range(66, 96))) <= 3, "junk stays"
    assert -1 in found, "the row without an id is lost"
