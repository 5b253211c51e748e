"""Which members of a band are compared, against all pairs."""

from __future__ import annotations

import numpy as np

from harvestgrid.llm import near_dedup


def related(rng, number, size, own):
    """Sets that share all but ``own`` of their ``size`` shingles."""
    core = rng.integers(0, 2**63, size - own, dtype=np.uint64)
    return [np.concatenate((core, rng.integers(0, 2**63, own, dtype=np.uint64))) for _ in range(number)]


def members_of(sets):
    return [{"id": i, "n": len(s), "tied": False, "sketch": near_dedup.sketch(s)} for i, s in enumerate(sets)]


def likeness(a, b):
    shared = len(np.intersect1d(a, b))
    return shared / (len(a) + len(b) - shared)


def test_a_link_between_long_texts_is_found_among_related_ones():
    for seed in range(5):
        rng = np.random.default_rng(seed)
        sets = related(rng, 30, 20_000, 4_000)
        sets[17] = np.concatenate((sets[4][:18_500], rng.integers(0, 2**63, 1_500, dtype=np.uint64)))
        assert likeness(sets[4], sets[17]) > 0.85 and likeness(sets[4], sets[5]) < 0.7
        assert (4, 17) in [tuple(sorted(p)) for p in near_dedup.closest_ties(members_of(sets), 80)]


def test_refuted_pairs_make_way_until_all_links_are_joined():
    rng = np.random.default_rng(3)
    sets = related(rng, 24, 3_000, 335) + related(rng, 6, 9_000, 995)  # all close to the threshold
    alike = {(a, b): likeness(sets[a], sets[b]) >= 0.8 for a in range(30) for b in range(a + 1, 30)}
    for a, b in ((0, 20), (3, 9), (9, 11), (25, 29)):
        sets[b] = np.concatenate((sets[a][:-200], rng.integers(0, 2**63, 200, dtype=np.uint64)))
    alike = {(a, b): likeness(sets[a], sets[b]) >= 0.8 for a, b in alike}
    verified, forests = [], 1
    while pairs := near_dedup.closest_ties(members_of(sets), 80, verified, forests):
        pairs = [tuple(sorted(p)) for p in pairs]
        assert len(set(pairs)) == len(pairs) and not {(v["a"], v["b"]) for v in verified} & set(pairs)
        verified += [{"a": a, "b": b, "linked": alike[a, b]} for a, b in pairs]
        forests *= 8

    def groups(links):
        part = list(range(30))
        for a, b in links:
            part = [part[a] if p == part[b] else p for p in part]
        return {frozenset(i for i in range(30) if part[i] == p) for p in part}

    assert groups(p for p, linked in alike.items() if linked) == groups((v["a"], v["b"]) for v in verified if v["linked"])
