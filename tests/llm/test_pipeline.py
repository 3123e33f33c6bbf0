"""The corpus pipeline from start to end on a small invented corpus."""

from __future__ import annotations

import random

import corpus_pipeline
from sensor_analytics.session import scratch_path


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeilnorstu", k=rng.randint(2, 8))) for _ in range(words))


def test_stages_remove_what_they_should_and_pack_the_rest(spark):
    folder = scratch_path(spark, "corpus")
    texts = {i: prose(i, 120) for i in range(200)}
    # a made-up insult marks toxic texts; a copy, a passage and a benchmark item repeat
    texts |= {i: texts[i] + " gromble" * 5 for i in range(0, 60, 3)}
    texts |= {100: texts[101], 110: texts[110] + "\n" + prose(900, 70), 111: texts[111] + "\n" + prose(900, 70)}
    texts |= {120: prose(901, 40), 121: None, 122: ""}
    docs = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(
        f"{folder}/documents.parquet")
    labels = [(i, 1, int(i < 60 and i % 3 == 0)) for i in range(90)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", prose(901, 40))], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")

    pieces = corpus_pipeline.run(spark, folder).toPandas()
    kept = set(pieces["doc_id"])
    assert not kept & {*range(0, 60, 3), 120} and {100, 110, 111, *range(60, 100)} <= kept
    # the copy lost its passage, so it is one of three empty documents
    assert len(kept & {101, 121, 122}) == 1
    assert pieces.groupby("sequence_id")["length"].sum().max() <= 2048
    tokens = pieces.drop_duplicates("doc_id").set_index("doc_id")["doc_tokens"]
    assert tokens[111] < tokens[110]
