import itertools

import pandas as pd
import pytest

from wavespark.operators.clean import replace_sentinel
from wavespark.operators.weights import rake


def test_raked_waves_share_one_mix():
    keys = itertools.product([2018, 2019], ["Junior", "Senior"], [True, False])
    cells = pd.DataFrame([(*k, n) for k, n in zip(keys, [10, 20, 30, 5, 7, 9, 40, 3])], columns=["wave", "level", "is_male", "n"])
    only_2019 = pd.DataFrame([(2019, "Head", True, 99)], columns=cells.columns)
    got = rake(pd.concat([cells, only_2019], ignore_index=True), "wave", ["level", "is_male"])
    assert "Head" not in set(got["level"])
    for m in ("level", "is_male"):
        target = cells.groupby(m)["n"].sum() / cells["n"].sum()
        for _, wave in got.groupby("wave"):
            share = (wave["n"] * wave["weight"]).groupby(wave[m]).sum() / wave["n"].sum()
            assert (share / target - 1).abs().max() < 1e-6


def test_rake_of_no_cells():
    assert rake(pd.DataFrame({"wave": [], "level": [], "n": []}), "wave", ["level"]).empty


def test_sentinel_is_replaced_in_listed_columns_only(spark):
    df = spark.createDataFrame([(0.0, 0.0, "a"), (None, 5.0, "b"), (7.0, None, "c")], "age double, salary double, city string")
    assert [tuple(r) for r in replace_sentinel(df, ["age"], 0, 31).collect()] == [(31.0, 0.0, "a"), (None, 5.0, "b"), (7.0, None, "c")]
    for wrong in ("city", "unknown"):
        with pytest.raises(ValueError):
            replace_sentinel(df, ["age", wrong], 0, 31)
