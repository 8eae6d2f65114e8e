"""The corpus pipeline over a small made-up corpus, from raw documents to token ids."""

from __future__ import annotations

import numpy as np

import corpus_pipeline


def test_pipeline_keeps_one_of_each_group_and_drops_junk(spark, scratch):
    rng = np.random.default_rng(3)
    vocabulary = [f"plain{i}" for i in range(400)]
    texts = {i: " ".join(rng.choice(vocabulary, 80)) for i in range(60)}
    texts |= {100: texts[1], 101: texts[2] + " end", 200: "short", 201: "## $$ " * 60, 202: None, 203: ""}
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    result = corpus_pipeline.run(spark, scratch)
    found = {r.doc_id: r for r in result.collect()}
    # The rules may reject either of two copies, but both never reach the end.
    assert not {1, 100} <= found.keys() and not {2, 101} <= found.keys()
    assert not found.keys() & {200, 201, 202, 203}
    assert len(found) >= 40 and all(r.token_ids for r in found.values())
