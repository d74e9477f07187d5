"""Similarity lists from plays, where one song is played by everyone and one
listener plays nearly everything. Listeners and songs are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from sonora.operators.similarity import songs_by_shared_listeners


@pytest.mark.parametrize("listed_together", [1000, 7])
def test_lists_equal_plain_loops(spark, listed_together):
    rng = random.Random(2)
    plays = {(f"u{i}", f"s{rng.randint(0, 60)}") for i in range(80) for _ in range(rng.randint(1, 6))}
    plays |= {(f"u{i}", "hit") for i in range(80)} | {("fan", f"s{i}") for i in range(58)} | {("one", "lonely")}
    audience, shared = defaultdict(set), Counter()
    for user, song in plays:
        audience[song].add(user)
    for a, b in permutations(audience, 2):
        if common := len(audience[a] & audience[b]):
            shared[a, b] = common
    expected = []
    for song in audience:
        ranked = sorted((-n / len(audience[a] | audience[b]), b, n) for (a, b), n in shared.items() if a == song)
        expected += [(song, i, b, n, -s) for i, (s, b, n) in enumerate(ranked[:10], 1)]
    clean = spark.createDataFrame([(u, s, 1) for u, s in plays], "user_id string, song_id string, play_count int")
    found = songs_by_shared_listeners(clean, 10, listed_together)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
