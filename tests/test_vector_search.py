"""How often the neighbour search moves a vector."""

import numpy as np

from ratingloom.operators import vector_search


def test_no_vector_is_stored_or_sent_once_per_cell(spark, frame, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    sizes = {"materialize": [], "compare_tiles": []}

    def recording(step):
        return lambda rows, *more: sizes[step.__name__].append(rows.count()) or step(
            rows, *more
        )

    for name in sizes:
        monkeypatch.setattr(
            vector_search, name, recording(getattr(vector_search, name))
        )
    vectors = np.random.default_rng(0).normal(size=(400, 4))
    books = frame(
        "book_id bigint, embedding array<double>", *enumerate(vectors.tolist())
    )
    assert vector_search.nearest_books(books).count() == 4_000
    assert max(sizes["materialize"]) == 400 and sum(sizes["compare_tiles"]) <= 4 * 400
