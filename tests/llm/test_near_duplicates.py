"""Near-duplicate classes against exact similarities of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from snapledger.llm import near_duplicates
from snapledger.llm.near_duplicates import (duplicate_classes, keep_one_per_class, prob_min_hash,
                                            shingle_hashes)
from tests.llm.rows import frame, odd_rows, prose, with_clashing_columns


def shingles(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
    size = min(5, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def exact_classes(texts):
    """Smallest id of every text's class, by comparing all pairs."""
    sets, root = {i: shingles(t or "") for i, t in texts.items()}, {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in texts:
        for j in texts:
            if i < j and sets[i] and sets[j]:
                n = len(sets[i] & sets[j])
                if n >= 0.8 * (len(sets[i]) + len(sets[j]) - n):
                    a, b = sorted((find(i), find(j)))
                    root[b] = a
    return {i: find(i) for i in texts}


def corpus():
    draw, rows = random.Random(3), []
    for group in range(40):
        words = prose(group, 120).split()
        for copy in range(1 if group else 90):
            edited = list(words)
            for _ in range(draw.choice((0, 1, 2, 3))):
                edited[draw.randrange(len(edited))] = f"edit{draw.randrange(10**6)}"
            rows.append((len(rows), " ".join(edited), None, None, None))
        rows.append((len(rows), " ".join(words[:60] + prose(1000 + group, 60).split()),
                     None, None, None))
        rows.append((len(rows), ", ".join(words).upper(), None, None, None))
    return rows


def test_classes_equal_those_of_all_pairs(spark):
    rows = corpus()
    got = {r["doc_id"]: r["class_id"] for r in duplicate_classes(
        with_clashing_columns(frame(spark, rows))).collect()}
    assert got == exact_classes({r[0]: r[1] for r in rows})


def test_copies_that_repeat_a_passage_are_found(spark):
    rows = []
    for group in range(30):
        words = prose(9000 + group, 204).split()
        rows.append((len(rows), " ".join(words), None, None, None))
        rows.append((len(rows), " ".join(words + words[50:64] * 50), None, None, None))
    got = {r["doc_id"]: r["class_id"] for r in duplicate_classes(frame(spark, rows)).collect()}
    assert got == exact_classes({r[0]: r[1] for r in rows}) == {i: i - i % 2 for i in got}


def test_large_buckets_give_the_same_classes(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 4)
    rows = corpus()
    got = {r["doc_id"]: r["class_id"] for r in duplicate_classes(frame(spark, rows)).collect()}
    assert got == exact_classes({r[0]: r[1] for r in rows})


def test_chains_of_large_buckets_stay_whole(spark, monkeypatch):
    """Every text resembles the next one only, so that no leader is close to them all."""
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 4)
    monkeypatch.setattr(near_duplicates, "LEADERS", 1)
    rows = []
    for chain in range(3):
        words = prose(5000 + chain, 200).split()
        for step in range(25):
            rows.append((len(rows), " ".join(words), None, None, None))
            for i in range(3):
                words[(8 * step + i) % 200] = f"step{chain}x{step}x{i}"
    got = {r["doc_id"]: r["class_id"] for r in duplicate_classes(frame(spark, rows)).collect()}
    assert got == exact_classes({r[0]: r[1] for r in rows})


def test_one_row_of_every_class_stays(spark):
    docs = frame(spark)
    out = keep_one_per_class(with_clashing_columns(docs))
    assert out.schema.names == with_clashing_columns(docs).schema.names
    ids = sorted((r["doc_id"] for r in out.collect()), key=str)
    before = sorted((r[0] for r in odd_rows()), key=str)
    for repeated in (7, 11, 11):  # 7 equals 6; 11 comes three times
        before.remove(repeated)
    assert ids == before
    assert keep_one_per_class(frame(spark, [])).count() == 0


def test_signature_estimates_the_probability_jaccard():
    items = np.arange(1, 301, dtype=np.uint64) * np.uint64(0x123456789ABCDEF)
    weights = np.where(np.arange(300) % 3 == 0, 5.0, 1.0)
    owner = np.repeat([0, 1], 250)
    a, b = prob_min_hash(owner, np.append(items[:250], items[50:]),
                         np.append(weights[:250], weights[50:]), 2, 2000)
    x, y = weights.copy(), weights.copy()
    x[250:], y[:50] = 0, 0
    both = [i for i in range(300) if x[i] and y[i]]
    truth = sum(1 / np.maximum(x / x[i], y / y[i]).sum() for i in both)
    assert abs((a == b).mean() - truth) < 0.04


def test_shingles_ignore_case_and_punctuation():
    texts = ["One two, three four five six", "", "one TWO three...four five six\n", " ,. ", "a b"]
    owner, hashes = shingle_hashes([t.encode() for t in texts])
    assert sorted(owner.tolist()) == [0, 0, 2, 2, 4]
    assert (hashes[owner == 0] == hashes[owner == 2]).all()


def test_parity_maps_never_differ_more_than_the_shingles():
    texts = [prose(0, n) + " " + prose(i, 20) for i, n in enumerate((0, 5, 50, 300, 300, 2000))]
    _, sets, parity = near_duplicates._sketch_texts([t.encode() for t in [*texts, "", texts[3]]])
    for x, a in zip(sets, parity):
        for y, b in zip(sets, parity):
            differing = sum(int(v).bit_count() for v in (a ^ b).view(np.uint64))
            assert differing <= len(np.setxor1d(x, y))
