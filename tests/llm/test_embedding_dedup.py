"""Near copies among embeddings against all pairs compared in full."""

import numpy as np
import pytest

from lagwatch.llm import embedding_dedup
from lagwatch.llm.embedding_dedup import near_copies

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows, threshold):
    """(vec_id, links, smallest id reachable, kept) of every row, by comparing each with each."""
    vectors = [np.array([np.nan if x is None else x for x in e or [0]], dtype=float) for _, e, _ in rows]
    links = [set() for _ in rows]
    for i, v in enumerate(vectors):
        for j, w in enumerate(vectors[:i]):
            n = min(len(v), len(w))
            if np.isfinite(v).all() and np.isfinite(w).all() and v.any() and w.any():
                if v[:n] @ w[:n] / np.linalg.norm(v) / np.linalg.norm(w) >= threshold:
                    links[i].add(j)
                    links[j].add(i)
    found = []
    for i, row in enumerate(rows):
        reached, new = set(), {i}
        while new:
            reached |= new
            new = set().union(*[links[j] for j in new]) - reached
        ids = [rows[j][0] for j in reached if rows[j][0] is not None]
        found.append((row[0], len(links[i]), min(ids, default=None), row[0] is not None and row[0] == min(ids)))
    return sorted(found, key=str)


def rows(seed=3, dims=24):
    """Scattered vectors, groups of near copies, chains, copies, scaled copies and vectors without a direction."""
    rng = np.random.default_rng(seed)
    spread = list(rng.normal(size=(120, dims)))
    spread += [spread[i] + rng.normal(size=dims) * s for i in range(8) for s in (0.05, 0.2, 0.3, 0.33, 0.36)]
    spread += [spread[20] * 0.98**k + rng.normal(size=dims) * 0.25 * k for k in range(9)]
    spread += [spread[5], spread[5], spread[6] * 1e20, spread[6] * 1e-20]
    table = [(int(i), [float(np.float32(x)) for x in v], 1) for i, v in zip(rng.permutation(10 * len(spread)), spread)]
    odd = [(None, table[7][1]), (None, None), (7001, None), (7002, []), (7003, [0.0] * dims), (7004, table[9][1][:3]), (table[3][0], table[4][1])]
    odd += [(7005, [None, *table[9][1][1:]]), (7006, [float("inf"), *table[9][1][1:]]), (7007, [float("nan"), 1.0])]
    return table + [(*o, None) for o in odd]


@pytest.mark.parametrize(("small", "large"), [(1024, 65536), (16, 40), (30, 30)])
def test_links_and_components_equal_all_pairs(spark, monkeypatch, small, large):
    monkeypatch.setattr(embedding_dedup, "SMALL_BLOCK", small)
    monkeypatch.setattr(embedding_dedup, "LARGE_BLOCK", large)
    table = rows()
    found = near_copies(spark.createDataFrame(table, SCHEMA).repartition(3), 0.95).collect()
    assert sorted(map(tuple, found), key=str) == brute(table, 0.95)


@pytest.mark.parametrize("tile", [(1024, 4096), (7, 11), (64, 8)])
def test_tiles_of_any_size_give_all_links(monkeypatch, tile):
    monkeypatch.setattr(embedding_dedup, "TILE", tile)
    rng = np.random.default_rng(2)
    unit = np.repeat(rng.normal(size=(40, 16)), 5, axis=0) + rng.normal(size=(200, 16)) * 0.2
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    copies, axes = rng.integers(1, 4, 200), embedding_dedup.principal_axes(unit)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    side = embedding_dedup.Side
    assert (embedding_dedup.compare_blocks(side(unit, axes), None, copies, 0.95)[0] == near @ copies).all()
    near[:90, :90] = near[90:, 90:] = False
    links, root = embedding_dedup.compare_blocks(side(unit[:90], axes), side(unit[90:], axes), copies, 0.95)
    assert (links == near @ copies).all() and (root[np.nonzero(near)[0]] == root[np.nonzero(near)[1]]).all()


def test_blocks_far_apart_are_not_compared():
    rng = np.random.default_rng(1)
    clusters = np.repeat(np.eye(8), 50, axis=0) + rng.normal(size=(400, 8)) * 0.01
    unit = clusters / np.linalg.norm(clusters, axis=1, keepdims=True)
    turned = unit @ embedding_dedup.principal_axes(unit)
    leaf = embedding_dedup.leaves(turned, embedding_dedup.median_cuts(turned, 3))
    boxes = embedding_dedup.pd.DataFrame(
        [(b, turned[leaf == b].min(axis=0), turned[leaf == b].max(axis=0)) for b in np.unique(leaf)], columns=["block", "low", "high"]
    )
    pairs = set(embedding_dedup._boxes_apart(boxes, 0.95))
    linked = {(min(a, b), max(a, b)) for a, b in zip(*(leaf[i] for i in np.nonzero(unit @ unit.T >= 0.95)))}
    assert linked <= pairs and len(pairs) < len(boxes) * (len(boxes) + 1) // 2


def test_tables_without_a_usable_vector(spark):
    table = spark.createDataFrame([(1, None, None), (2, [0.0], None), (None, [], None)], SCHEMA)
    assert sorted(map(tuple, near_copies(table).collect()), key=str) == [(1, 0, 1, True), (2, 0, 2, True), (None, 0, None, False)]
    assert near_copies(spark.createDataFrame([], SCHEMA)).count() == 0
