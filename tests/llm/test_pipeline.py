"""The whole corpus pipeline on a small folder of tables made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from fidelis.operators.materialize import materialize


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    """Toxic rows (with a word made up for them), copies, a near copy, null and empty texts, an extra column."""
    chance = random.Random(9)
    words = [f"w{chance.randrange(10**6)}" for _ in range(3000)]
    clean = [" ".join(chance.sample(words, 40)) for _ in range(120)]
    toxic = [f"{' '.join(chance.sample(words, 20))} vilewordish" for _ in range(80)]
    rows = [(i, t, "site", 0) for i, t in enumerate(clean)] + [(1000 + i, t, "site", 1) for i, t in enumerate(toxic)]
    more = [(500, clean[0], "site", 0), (501, f"{clean[1]} end", "site", 0), (502, None, "site", 0), (503, "", None, 0), (504, None, None, 0)]
    schema = "doc_id bigint, text string, source string, toxicity int"
    docs = spark.createDataFrame(rows + more, schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.where("text is not null").selectExpr("doc_id", "1 as quality", "toxicity as toxic").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in found}
    assert kept - {502, 503, 504} == {*range(1, 120), 500}  # of equal texts the last id stays, of near copies the first
    assert len(kept & {502, 503, 504}) <= 1 and all(r.round_trip for r in found)
    assert all(r.n_tokens == len(r.token_ids) for r in found)


def test_texts_are_not_written_beside_their_token_ids(spark, monkeypatch):
    written = []
    monkeypatch.setattr(corpus_pipeline, "materialize", lambda df, label: written.append(df.columns) or materialize(df, label))
    docs = spark.createDataFrame([(1, "one  text\u00e9", "x"), (2, None, None), (3, "", "x")], "doc_id bigint, text string, source string")
    found = corpus_pipeline.tokenise(spark, docs, "").collect()
    assert len(found) == 3 and all(r.round_trip for r in found)
    assert written == [["doc_id", "source", "token_ids", "digest"]]
