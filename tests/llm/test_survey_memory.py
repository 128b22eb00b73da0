"""What a task holds while it looks for frequent shingles in a large batch of texts."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from retailflow.llm import near_duplicates
from retailflow.session import BATCH_BYTES, small_batches


def made_up_batch(texts: int, words: int) -> pa.RecordBatch:
    """Texts of random words; every fourth one begins with a passage that all of these share."""
    rng = random.Random(3)
    passage = " ".join(f"shared{i}" for i in range(10))
    rows = [(passage + " ") * (k % 4 == 0) + " ".join(f"w{rng.randrange(10**6)}" for _ in range(words))
            for k in range(texts)]
    return pa.RecordBatch.from_pydict({"id": pa.array(range(texts)), "row": pa.array(range(texts)), "text": rows})


def test_a_batch_takes_little_more_than_its_sets():
    batch = made_up_batch(4000, 400)
    list(near_duplicates._survey(iter([batch.slice(0, 10)])))  # tables that are made once
    fixed = 2**20 * 8  # counters
    tracemalloc.start()
    try:
        found = list(near_duplicates._survey(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    sizes = sum(found[0]["size"].to_pylist())
    assert peak - fixed < 2 * 8 * sizes


def test_shingles_are_counted_over_all_sets_of_a_batch():
    batch = made_up_batch(4000, 20)
    sets = list(near_duplicates.shingle_sets(batch["text"]))
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    told = list(near_duplicates._survey(iter([batch])))[1]
    found = dict(zip(told["token"].to_numpy().view(np.uint64).tolist(), told["seen"].to_pylist()))
    assert found == dict(zip(values[counts > 2].tolist(), counts[counts > 2].tolist()))
    assert list(found.values()).count(1000) == 6


def test_texts_reach_tasks_in_small_batches(spark, monkeypatch):
    before, during, stored = spark.conf.get(BATCH_BYTES), {}, near_duplicates.NearDuplicates._stored

    def noted(self, rows, name):
        during[name] = spark.conf.get(BATCH_BYTES)
        return stored(self, rows, name)

    monkeypatch.setattr(near_duplicates.NearDuplicates, "_stored", noted)
    near_duplicates.NearDuplicates(spark.createDataFrame([(1, "a few words"), (2, "a few words")], "doc_id long, text string"))
    assert during.pop("survey") == before  # it finds frequent shingles within a batch
    assert set(during.values()) == {"4m"} and spark.conf.get(BATCH_BYTES) == before

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.nbytes]})

    texts = spark.range(0, 6000, 1, 1).selectExpr("repeat('word ', 600) as text")
    with small_batches(spark):
        found = [r.n for r in texts.mapInArrow(sizes, "n long").collect()]
    assert sum(found) > 6000 * 3000 and max(found) < 5 * 2**20
