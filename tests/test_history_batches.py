"""Test that history features are computed only for selected rows."""

import pyarrow as pa

from ebbwatch.operators import history_batches


def test_sparse_selection_is_returned_in_one_batch(monkeypatch):
    monkeypatch.setattr(history_batches, "_CELLS_PER_BATCH", 8)
    input_batch = pa.RecordBatch.from_pylist(
        [{"who": n // 50, "x": n, "wanted": n in (10, 50, 99)} for n in range(100)]
    )
    features = [("x", "lag", 2), ("x", "mean", 2)]
    (output_batch,) = history_batches.append_history(
        [input_batch[:9], input_batch[9:]],
        features,
        ["lag", "mean"],
        ["x"],
        "who",
        "x",
        "wanted",
    )
    assert output_batch.to_pydict() == {
        "x": [10, 50, 99],
        "lag": [8, None, 97],
        "mean": [9, 50, 98],
    }
