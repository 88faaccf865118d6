"""Service graphs, fault localisation and request load on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

from kpiwatch.operators import traces
from kpiwatch.plans import traces as jobs

SPANS = ("trace_id long, span_id long, parent_id long, service string, peer_service string, name string, kind string, "
         "started_at timestamp, duration_us long, error boolean")
START = dt.datetime(2024, 5, 6, 23, 59, 59, tzinfo=dt.timezone.utc)


def at(us: int) -> dt.datetime:
    return START + dt.timedelta(microseconds=us)


def span(trace, number, parent, service, start, duration, peer=None, error=False):
    return (trace, number, parent, service, peer, "get", "server", at(start), duration, error)


def test_graph_counts_calls_once_on_the_day_a_trace_began(spark):
    rows = [
        span(1, 1, None, "Front", 0, 5_000_000),
        span(1, 2, 1, "front", 10, 100, peer="cart"),           # names a peer, but has a child
        span(1, 3, 2, "CART", 2_000_000, 50, error=None),       # after midnight
        span(1, 3, 2, "cart", 2_000_000, 50, error=True),       # the same span again, now failed
        span(1, 4, 3, "cart", 2_000_010, 10, peer="cart-db"),
        span(1, 5, 9, "lost", 2_000_010, 10, peer="LOST"),      # parent missing, peer is itself
    ]
    found = traces.service_dependencies(spark.createDataFrame(rows + rows, SPANS)).collect()
    day = dt.date(2024, 5, 6)
    assert sorted(map(tuple, found)) == [(day, "cart", "cart-db", 1, 0), (day, "front", "cart", 1, 1)]


def test_written_graph_keeps_days_that_a_rerun_does_not_cover(spark, scratch_dir, tmp_path):
    for number, start in enumerate((0, 2_000_000, 2_000_000)):
        rows = [span(1, 1, None, "a", start, 10, peer="b")] * (number + 1) + [span(2 + n, 1, None, "a", start, 10, peer="b") for n in range(number)]
        spark.createDataFrame(rows, SPANS).write.parquet(f"{tmp_path}/{number}/trace_spans.parquet")
        jobs.service_dependencies(spark, f"{tmp_path}/{number}", f"{scratch_dir}/graph")
    written = spark.read.parquet(f"{scratch_dir}/graph").select("day", "calls").collect()
    assert sorted(map(tuple, written)) == [(dt.date(2024, 5, 6), 1), (dt.date(2024, 5, 7), 3)]


def test_own_time_leaves_out_what_any_child_covers(spark):
    draw = random.Random(4)
    rows = [span(1, 0, None, "s0", 0, 3_000)]
    rows += [span(1, n, draw.randrange(n), f"s{draw.randrange(4)}", draw.randrange(-200, 3_000), draw.randrange(1_500)) for n in range(1, 60)]
    rows.append(span(1, 99, 0, "s1", 0, None))
    want: dict[str, int] = {}
    micros = lambda row: int((row[7] - START) / dt.timedelta(microseconds=1))
    for row in rows[:-1]:
        run = set(range(micros(row), micros(row) + row[8]))
        for child in rows[:-1]:
            if child[2] == row[1]:
                run -= set(range(micros(child), micros(child) + child[8]))
        want[row[3]] = want.get(row[3], 0) + len(run)
    found = traces.service_times(spark.createDataFrame(rows + rows[:5], SPANS)).collect()
    assert {row.service: row.own_us for row in found} == want


def test_fault_is_placed_at_the_service_that_slowed_down(spark):
    minute = 60_000_000
    rows = []
    for trace in range(8):
        slow = 9_000 if trace >= 4 else 1_000
        rows += [span(trace, 1, None, "front", trace * minute, slow + 500), span(trace, 2, 1, "cart", trace * minute + 100, slow)]
    rows.append(span(99, 1, None, "only-later", 5 * minute, 7))
    faults = spark.createDataFrame([("e", at(0), at(4 * minute), at(7 * minute))] * 2,
                                   "experiment_id string, experiment_start timestamp, fault_start timestamp, fault_end timestamp")
    found = {row.service: tuple(row)[2:] for row in traces.locate_fault_service(spark.createDataFrame(rows, SPANS), faults).collect()}
    assert found == {"cart": (1.0, 9.0, 8.0, 1), "front": (0.5, 0.5, 0.0, 2), "only-later": (None, 0.007, None, None)}
