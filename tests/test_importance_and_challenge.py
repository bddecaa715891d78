"""What attributes add to a model, and challengers of the champion."""

from __future__ import annotations

import pytest

from orchard.operators import versions
from orchard.plans import training


def test_a_replaced_version_can_be_made_champion_again(spark, scratch_dir):
    registry = training.ModelRegistry(spark, scratch_dir)
    for run in ("old", "new"):
        registry.register("m", run, "e", None, f"/models/{run}")
    assert registry.resolve("m") == "/models/new"
    assert registry.restore("m", 1) == 3 and registry.resolve("m") == "/models/old"
    assert [r.run_id for r in registry.versions("m").orderBy("version").collect()] == ["old", "new", "old"]
    with pytest.raises(LookupError):
        registry.restore("m", 9)
