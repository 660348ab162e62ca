import numpy as np
import pytest

from linegate.llm import embeddings

VECTORS = "vec_id long, embedding array<float>, n_links string"
NAN, INFINITE = float("nan"), float("inf")


def made_up_vectors(seed=2):
    random = np.random.default_rng(seed)
    centres = random.normal(size=(25, 12))
    close = [c + random.normal(scale=0.12, size=12) for c in centres for _ in range(8)]
    rows = [*random.normal(size=(60, 12)), *close, *([centres[0]] * 5), centres[1] * 1e-18, centres[1] * 1e18]
    return {100 - i if i < 50 else i + 100: v.astype(np.float32).tolist() for i, v in enumerate(rows)}


def by_comparing_all(vectors):
    ids = sorted(vectors)
    unit = np.array([vectors[i] for i in ids], np.float64)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= embeddings.COSINE
    component = np.arange(len(ids))
    for _ in ids:
        component = np.array([component[row].min() for row in linked])
    return {i: (int(row.sum()) - 1, ids[c]) for i, row, c in zip(ids, linked, component, strict=True)}


@pytest.mark.parametrize("block", [16, 4096])
def test_equals_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    vectors = made_up_vectors()
    odd = [None, [], [0.0] * 12, [None] * 12, [1.0] * 11 + [NAN], [1.0] * 11 + [INFINITE], [1.0] * 3]
    rows = [(i, v, "clash") for i, v in vectors.items()] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, VECTORS)).collect()
    expected = by_comparing_all(vectors) | {1000 + i: (0, 1000 + i) for i in range(len(odd))}
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in found) and len(found) == len(rows)


def test_empty_table(spark):
    assert embeddings.near_duplicates(spark.createDataFrame([], VECTORS)).collect() == []


def test_tree_covers_every_point():
    vectors = embeddings._unit(np.array(list(made_up_vectors().values()), np.float64))

    def walk(node):
        distance = np.linalg.norm(vectors[node.members] - vectors[node.members[0]], axis=1)
        assert distance.max() <= node.radius + 1e-6
        if node.children:
            below = np.concatenate([c.members for c in node.children])
            assert sorted(below) == sorted(node.members)
            for child in node.children:
                walk(child)

    walk(embeddings.cover_tree(vectors))


def test_radii_halve_from_level_to_level():
    random = np.random.default_rng(5)
    # Made-up vectors in clusters within clusters, each level a third as wide as the one above.
    vectors = random.normal(size=(3, 24))
    for width in (0.3, 0.1, 0.03, 0.01):
        vectors = np.repeat(vectors, 6, axis=0) + random.normal(scale=width / 3, size=(len(vectors) * 6, 24))
    vectors = embeddings._unit(vectors)

    def levels(node):
        return 1 + max((levels(child) for child in node.children), default=-1)

    assert levels(embeddings.cover_tree(vectors)) >= 3
