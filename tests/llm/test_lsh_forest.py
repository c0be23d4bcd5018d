"""Test the Jaccard similarity join against an all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest

from adstrata.llm import classes
from adstrata.llm.lsh_forest import ForestSettings


def test_prefix_length_decreases_as_target_recall_increases():
    assert [
        ForestSettings(recall=recall).shortest_prefix
        for recall in (0.99, 0.999, 0.99999, 0.9999999)
    ] == [7, 6, 5, 4]
    with pytest.raises(ValueError, match="cannot reach"):
        ForestSettings(threshold=0.1, trees=8)
