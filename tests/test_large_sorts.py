"""Large tables are sorted in more and smaller partitions, with the same rows."""

import pytest

from roadwatch import session
from roadwatch.operators import journeys, traffic
from roadwatch.sources.tables import position_reports
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize(
    ("operator", "sql"),
    [
        (traffic.trip_summary, traffic.TRIP_SUMMARY_SQL),
        (journeys.origin_destination_flows, journeys.ORIGIN_DESTINATION_FLOWS_SQL),
        (journeys.unregistered_vehicle_tracks, journeys.UNREGISTERED_VEHICLE_TRACKS_SQL),
    ],
)
def test_partitions_grow_with_the_rows(spark, data_root, monkeypatch, capsys, operator, sql):
    monkeypatch.setattr(session, "ROWS_PER_SORT", 50)
    data_dir = f"{data_root}/sf0.001"
    result = operator(position_reports(spark, data_dir))
    if operator is traffic.trip_summary:
        result.explain()
        n = -(-position_reports(spark, data_dir).count() // 50)
        plan = capsys.readouterr().out
        assert f", {n}), REPARTITION_BY_NUM" in plan and plan.count("Exchange hashpartitioning") == 2
    assert_same_rows(result, duck(data_dir), sql)
