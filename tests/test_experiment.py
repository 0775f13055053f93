import numpy as np
import pytest

from labelspark.operators import selection


def test_param_grid(spark):
    grid = selection.param_grid(spark).orderBy("rank").collect()
    assert len(grid) == 360
    assert (grid[0].C, grid[0].gamma) == (2.0 ** 14, 4.0)
    assert (grid[1].C, grid[1].gamma) == (2.0 ** 14, 2.0)
    assert (grid[-1].C, grid[-1].gamma) == (2.0 ** -5, 2.0 ** -15)
