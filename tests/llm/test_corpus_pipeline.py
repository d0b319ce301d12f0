"""The stages of the corpus pipeline together, over made-up documents."""

from __future__ import annotations

import hashlib
import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(4)
    passage, item, *own = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
                           for n in (60, 20, 80, 80, 80, 80))
    texts = {1: own[0], 2: own[0], 3: "12 34", 4: f"{own[1]} {passage}", 5: f"{own[2]} {passage}",
             6: f"{own[3]} {item}", 7: None}
    spark.createDataFrame([(i, t, "a", len(t or "")) for i, t in texts.items()],
                          "doc_id long, text string, lang string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {1, 4, 5}
    assert found[5].text_sha256 == hashlib.sha256(own[2].encode()).hexdigest()
    assert found[4].text_sha256 == hashlib.sha256(texts[4].encode()).hexdigest()
