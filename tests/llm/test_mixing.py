"""Chances of the documents in a mix."""

from __future__ import annotations

import numpy as np

from refusalscope.llm.mixing import _fly


def test_chances_do_not_depend_on_size(spark):
    import pandas as pd

    rng = np.random.default_rng(4)
    size, runs, chosen = np.arange(1, 41) ** 2, 4000, np.zeros(40)
    for _ in range(runs):
        group = pd.DataFrame({"__row": range(40), "size": size, "share": 0.3, "place": rng.random(40), "draw": rng.random(40)})
        chosen[_fly(group).sort_values("__row")["size"].map({s: i for i, s in enumerate(size)})] += _fly(group).sort_values("__row")["share"]
    assert np.abs(chosen / runs - 0.3).max() < 5 * np.sqrt(0.21 / runs)
    assert abs(np.corrcoef(size, chosen)[0, 1]) < 0.5
