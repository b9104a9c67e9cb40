"""The event history against a plain reading of the dump lines."""
from collections import Counter

import pytest

from conftest import data_folder
from fleetlake import jobs
from fleetlake.plans import history
from test_dump_text import py_parse


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_each_event_is_loaded_once(spark, scratch, sf):
    folder, place = data_folder(sf), f"{scratch}/history"
    lines = [tuple(r) for r in spark.read.parquet(f"{folder}/dump_lines.parquet").select("source_file", "line_no", "line").collect()]
    events = spark.read.parquet(f"{folder}/hfp_events.parquet")
    uuid = 2 + history.RAW_COLUMNS.index("uuid")
    seen, added = {r[0] for r in events.select("uuid").collect()}, Counter()
    typed = sorted((r for r in py_parse(lines)[0] if r[uuid] is not None), key=lambda r: r[:2])
    usable = Counter(r[0] for r in typed)
    for row in typed:
        if row[uuid] not in seen:
            seen.add(row[uuid])
            added[row[0]] += 1
    total = Counter(f for f, _, line in lines if line.strip())
    want = sorted((f, total[f], total[f] - usable[f], usable[f] - added[f], added[f]) for f in {r[0] for r in lines})

    history.start_history(events, place)
    assert sorted(map(tuple, jobs.history_load(spark, folder, place).collect())) == want
    stored = spark.read.parquet(f"{place}/events")
    assert stored.count() == events.count() + sum(added.values())
    assert stored.columns == events.columns and stored.exceptAll(events).count() == sum(added.values()) > 0
    assert history.quarantined_lines(spark, place).count() == sum(total.values()) - len(typed)

    again = jobs.history_load(spark, folder, place).collect()
    assert sum(r.n_added for r in again) == 0 and spark.read.parquet(f"{place}/events").count() == stored.count()
    assert history.quarantined_lines(spark, place).count() == sum(total.values()) - len(typed)
