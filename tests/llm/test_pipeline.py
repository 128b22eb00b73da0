"""The whole corpus pipeline over planted documents.  All texts are made up."""

import random

import corpus_pipeline


def prose(seed, words=90):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "ter", "en", "dos"], k=rng.randint(1, 4))) for _ in range(words))


def test_planted_documents_and_a_second_run_on_the_result(spark, scratch):
    good = {i: prose(i) for i in range(40)}
    question = prose(1000, 30)
    planted = {100: good[3], 101: good[4] + " more", 102: "$$$ " * 50, 103: prose(5000) + " " + question,
               104: prose(6000) + " write to eve@example.com"}
    rows = [(i, text, "en", "x", len(text), 1, 2.0, "m") for i, text in {**good, **planted}.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, copies int, rate double, mixing string"
    spark.createDataFrame(rows, schema).repartition(4).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    result = corpus_pipeline.run(spark, scratch)
    kept = {r.doc_id: r.text for r in result.collect()}
    assert set(kept) == set(good) | {104}
    assert all(kept[i] == good[i] for i in good) and "eve@" not in kept[104]
    again = f"{scratch}/again"
    result.write.parquet(f"{again}/documents.parquet")
    spark.read.parquet(f"{scratch}/benchmark.parquet").write.parquet(f"{again}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, again).collect()} == set(kept)
