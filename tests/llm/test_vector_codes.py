import numpy as np
import pytest

from linegate.llm import vector_codes

COLUMNS = "vec_id long, embedding array<double>, label string, code int, error string"


def plain_codes(vectors, parts=8, entries=16, rounds=6):
    """The rule, comparing every part with every entry; vectors in order of id."""
    whole = np.floor(np.array(vectors) * 4096).astype(np.int64).reshape(len(vectors), parts, -1).swapaxes(0, 1)
    books = whole[:, :entries].copy()

    def squares():
        return ((whole[:, :, None] - books[:, None]) ** 2).sum(axis=3)

    for _ in range(rounds):
        nearest = squares().argmin(axis=2)
        for part, entry in np.ndindex(books.shape[:2]):
            own = whole[part][nearest[part] == entry]
            if len(own):
                books[part, entry] = own.sum(axis=0) // len(own)
    codes = ["".join(f"{n:02x}" for n in code) for code in squares().argmin(axis=2).T]
    return codes, squares().min(axis=2).sum(axis=0).tolist(), books


def compare(spark, vectors, splits=3):
    rows = [(i, v, str(i % 3), 0, "clash") for i, v in enumerate(vectors)]
    found = vector_codes.compress(spark.createDataFrame(rows, COLUMNS).repartition(splits))
    codes, errors, books = plain_codes(vectors)
    assert [(r.vec_id, r.label, r.code, r.error) for r in found.rows.orderBy("vec_id").collect()] == [
        (i, str(i % 3), c, e) for i, (c, e) in enumerate(zip(codes, errors, strict=True))
    ]
    assert (found.codebooks == books).all()


@pytest.mark.parametrize("block", [50, 4096])
def test_equals_a_comparison_with_every_entry(spark, monkeypatch, block):
    monkeypatch.setattr(vector_codes, "BLOCK", block)
    draw = np.random.default_rng(block)
    clusters = draw.normal(size=(12, 16))[draw.integers(12, size=900)] + draw.normal(scale=0.02, size=(900, 16))
    compare(spark, clusters.tolist())
    # Whole numbers on a small grid give many equal distances and equal vectors.
    compare(spark, draw.integers(-2, 3, size=(400, 16)).astype(float).tolist())
    compare(spark, [[1.0] * 8] * 5)


def test_most_points_of_clusters_are_assigned_with_their_ball():
    draw = np.random.default_rng(1)
    centres = draw.integers(-4000, 4000, size=(16, 8))
    points = centres[draw.integers(16, size=4000)] + draw.integers(-20, 20, size=(4000, 8))
    order, balls = vector_codes.cover_tree(points)
    whole, _, single, _ = vector_codes.assign(points[order], balls, centres)
    assert len(single) == 0 and len(whole) < 100


def test_balls_nest_and_hold_their_points():
    points = np.random.default_rng(2).integers(-4000, 4000, size=(3000, 4))
    order, balls = vector_codes.cover_tree(points)
    points = points[order]
    assert sorted(order) == list(range(3000))
    for start, end, first, last, radius in balls.tolist():
        assert np.linalg.norm(points[start:end] - points[start], axis=1).max() <= radius + 1e-6
        if last > first:
            inner = balls[first:last]
            assert inner["start"][0] == start and inner["end"][-1] == end and (inner["radius"] <= radius / 2 + 1e-6).all()


def test_odd_rows(spark):
    good = [0.5] * 8
    rows = [
        (1, good, None), (1, good, "a"), (2, None, "a"), (3, [None, *good[1:]], "a"), (4, [float("nan"), *good[1:]], "a"),
        (5, [float("inf"), *good[1:]], "a"), (6, [0.0] * 8, "a"), (7, [1.0] * 16, "a"), (8, [], "a"), (None, good, "a"),
    ]
    found = vector_codes.compress(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string"))
    assert sorted(((r.vec_id or 0), r.code is None) for r in found.rows.collect()) == [
        (0, False), (1, False), (1, False), (6, False), (7, True), (8, True)
    ]


def test_empty_table(spark):
    found = vector_codes.compress(spark.createDataFrame([], COLUMNS))
    assert found.rows.collect() == [] and found.codebooks.size == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(spark.createDataFrame([(1, [1.0] * 9, None, None, None)], COLUMNS))
