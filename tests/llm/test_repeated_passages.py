"""Repeated passages and the index that finds them, against brute force.  All texts are made up."""

import random

import numpy as np
import pytest

from retailflow.llm import repeated_passages
from retailflow.llm.fm_index import FmIndex

SCHEMA = "doc_id long, text string, row string, starts int, passages string"


def test_index_finds_first_sequence_with_each_window():
    rng = np.random.default_rng(3)
    for _ in range(200):
        window = int(rng.integers(2, 9))
        sequences = [rng.integers(0, rng.integers(1, 4), rng.integers(0, 20)).astype(np.uint64)
                     for _ in range(rng.integers(1, 8))]
        words, lengths = np.concatenate(sequences), np.array([len(s) for s in sequences])
        if not len(words):
            continue
        labels = rng.permutation(len(sequences))
        first = {}
        for sequence, label in zip(sequences, labels):
            for i in range(len(sequence) - window + 1):
                name = tuple(sequence[i:i + window])
                first[name] = min(first.get(name, label), label)
        expected = [first[tuple(s[i:i + window])] for s in sequences for i in range(len(s) - window + 1)]
        assert FmIndex(words, lengths, labels, window).least_labels(words, lengths).tolist() == expected


def brute_force(rows):
    texts = [(i, (text or "").encode().split()) for i, text in rows]
    first = {}
    for i, words in texts:
        for k in range(len(words) - 49 if i is not None else 0):
            first[tuple(words[k:k + 50])] = min(first.get(tuple(words[k:k + 50]), i), i)
    found = []
    for i, words in texts:
        covered = set()
        for k in range(len(words) - 49 if i is not None else 0):
            if first[tuple(words[k:k + 50])] < i:
                covered.update(range(k, k + 50))
        found.append((i, len(words), len(covered), b" ".join(
            word for k, word in enumerate(words) if k not in covered).decode()))
    return sorted(found, key=str)


def removed(spark, rows):
    docs = spark.createDataFrame([(*row, "x", 1, "old") for row in rows], SCHEMA).repartition(5)
    got = repeated_passages.RepeatedPassages(docs).removed()
    assert got.columns == ["doc_id", "text", "row", "starts", "passages"]
    return sorted(((r.doc_id, *r.passages) for r in got.collect()), key=str)


@pytest.mark.parametrize("frequent_from", [3, 256])
def test_equals_brute_force(spark, monkeypatch, frequent_from):
    monkeypatch.setattr(repeated_passages, "FREQUENT_FROM", frequent_from)
    rng = random.Random(4)

    def prose(count):
        return ["".join(rng.choices("abcdeé漢", k=rng.randint(1, 6))) for _ in range(count)]

    passages = [prose(n) for n in (29, 30, 49, 50, 51, 70, 200)]
    rows = [(None, None), (5, None), (6, ""), (7, " \n\t"), (8, "a " * 49), (9, "a " * 50), (10, "a " * 120),
            (11, "a a " * 60), (12, "A " * 60)]
    for i in range(60):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += prose(rng.choice([0, 3, 40])) + rng.choice(passages)[rng.choice([0, 0, 10]):]
        rows.append((rng.randint(-5, 90), rng.choice([" ", "\n", " \r\x0b"]).join(words)))
    rows += [rows[-1], rows[20], (1000, rows[20][1]), (None, rows[20][1])]
    got = removed(spark, rows)
    assert got == brute_force(rows)
    assert sum(r[2] for r in got) > 2000


def test_empty_table(spark):
    assert removed(spark, []) == []
