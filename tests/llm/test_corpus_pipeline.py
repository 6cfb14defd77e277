"""The whole pipeline on a small made-up corpus with one case for each stage."""

from __future__ import annotations

from odd_texts import ODD, documents, prose

import corpus_pipeline


def test_each_stage_takes_effect_and_clean_documents_stay(spark, scratch):
    clean = [prose(120, i).replace("\n", " ") for i in range(60)]
    junk = [prose(120, 500 + i).upper().replace(" ", "!! ") for i in range(20)]
    leak = prose(60, 900).replace("\n", " ")
    near = clean[0].replace(clean[0].split()[60], "changed", 1)
    texts = [*clean, *junk, prose(80, 7).replace("\n", " ") + " " + leak, near, clean[1] + "\nAll rights reserved.", *ODD]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 60)) for i in range(70)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch).checkpoint()
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.collect()})
    assert not kept[0] & set(range(60, 80)) and set(range(60)) <= kept[0]
    assert 80 in kept[2] - kept[3]
    assert len(kept[3] & {0, 81}) == len(kept[3] & {1, 82}) == 1 and set(range(2, 60)) <= kept[3]
    rows = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in rows} == kept[3]
    assert all(r.text == texts[r.doc_id] for r in rows if 2 <= r.doc_id < 60)
