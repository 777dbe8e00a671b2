"""Jobs train full-size forests on cells aggregated from all training rows."""

import numpy as np
import pytest

from limnostar.catalog import find_jobs
from limnostar.ml import training
from limnostar.ml.cells import count_cells
from limnostar.ml.training import ModelSettings
from tests.test_forest import collect_blocks

SHORT_NETWORK = {"settings": ModelSettings(max_iterations=1)}
JOBS = {
    "duration_report": SHORT_NETWORK,
    "score_new_readings": {},
    "score_forest": {},
    "forest_accuracy": {},
    "forest_unseen_places": {},
    "compare_models": SHORT_NETWORK,
    "forest_importance": {},
    "forest_later_years": {},
}


class ForestTrainingReached(Exception):
    """Raised to stop a job just before tree training starts."""


def assert_trains_on_cells(job, monkeypatch):
    row_counts = []

    def spy_count_cells(train_df, n_slots):
        row_counts.append(train_df.count())
        return count_cells(train_df, n_slots)

    def fake_grow_trees(cells, n_trees, max_depth, seed):
        table = np.concatenate(list(collect_blocks(cells).values()))
        assert (n_trees, max_depth, seed) == (200, 10, 42)
        assert len(table) < table[:, -1].sum() == row_counts[0]
        raise ForestTrainingReached

    monkeypatch.setattr(training, "count_cells", spy_count_cells)
    monkeypatch.setattr(training, "grow_trees", fake_grow_trees)
    with pytest.raises(ForestTrainingReached):
        job()


@pytest.mark.parametrize("name", JOBS)
def test_job_trains_full_size_forest_on_cells_from_all_rows(
    spark, small_data, monkeypatch, name
):
    assert_trains_on_cells(
        lambda: find_jobs()[name](spark, small_data, **JOBS[name]), monkeypatch
    )
