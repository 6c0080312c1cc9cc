"""Connected components of edge tables."""

from __future__ import annotations

from salesrecon.operators.components import connected_components


def test_components(spark):
    path = [(i, i + 1) for i in range(60)] + [(70, 71), (71, 70), (80, 80), (None, 3)]
    found = connected_components(spark.createDataFrame(path, "a long, b long"))
    assert {(r.node, r.component) for r in found.collect()} == {(i, 0) for i in range(61)} | {(70, 70), (71, 70)}
