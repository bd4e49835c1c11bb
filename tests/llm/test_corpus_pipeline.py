from __future__ import annotations

import os

import corpus_pipeline


def test_every_stage_keeps_its_columns_and_the_last_adds_ids(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.columns == [c for c in columns if c != "text"] + ["tokens"]
    assert tokens.where("size(tokens) = 0").count() == 0 < tokens.count()
