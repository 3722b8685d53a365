"""Periodic runs against plain search. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from chartloom.llm import periodic


def plain_runs(words):
    """All runs by comparing every word with the one q further, for every q."""
    found = []
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            if length >= max(24, 3 * q) and not any(
                    q % d == 0 and all(words[x] == words[x + d] for x in range(i, i + q)) for d in range(1, q)):
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng):
    """Words in which blocks repeat a few times, some of them repetitive inside."""
    words, kinds = [], rng.choice([1, 2, 3, 5, 100])
    for _ in range(rng.randint(0, 6)):
        block = [str(rng.randrange(kinds)) for _ in range(rng.randint(1, rng.choice([4, 12, 40, 90])))]
        if rng.random() < 0.3:
            block[len(block) // 2:] = ["0"] * (len(block) - len(block) // 2)
        words += block * rng.choice([1, 2, 3, 3, 4, 8]) + block[:rng.randrange(len(block) + 1)]
    return words


def test_runs_against_plain_search():
    rng = random.Random(1)
    for _ in range(150):
        texts = [repetitive(rng) for _ in range(rng.randint(0, 5))]
        assert periodic.runs_of_texts([[w.encode() for w in t] for t in texts]) == [plain_runs(t) for t in texts]


def test_report(spark):
    loop = [f"w{i}" for i in range(10)]
    texts = {1: " ".join(["a", *loop * 4, "b"]), 2: "no repetition here", 3: None, 4: "", 5: "é\t" * 30, 6: "  x   " * 3,
             7: " ".join([*loop * 3, *["z"] * 24])}
    rows = [(k, t, "mine") for k, t in texts.items()] + [(None, texts[1], "mine"), (1, texts[1], "mine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    out = periodic.repetition_report(docs)
    assert out.count() == len(rows) and periodic.repetition_report(docs.limit(0)).count() == 0
    got = {r["doc_id"]: r for r in out.collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()
    assert tuple(got[1])[1:6] == (1, 1, 40, 10, 4000)
    assert got[1]["runs_sha256"] == digest("1,40,10\n") and got[1]["collapsed_sha256"] == digest(" ".join(["a", *loop, "b"]))
    assert tuple(got[3])[1:6] == (0, None, None, None, None) and got[3]["collapsed_sha256"] == got[4]["runs_sha256"] == digest("")
    assert got[5]["exponent_milli"] == 30000 and got[5]["collapsed_sha256"] == digest("é")
    assert tuple(got[7])[1:6] == (2, 30, 24, 1, 24000)
    assert periodic.find_repetition(docs).where("doc_id = 2").first()["collapsed"] == texts[2]
