import re
from collections import defaultdict
from statistics import median

import pytest

from cityblotter.functions.parse import parse_coordinate
from cityblotter.plans import placement, staging


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unplaced_incidents_by_definition(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    fire = spark.read.parquet(f"{root}/fire_calls.parquet")
    crime = staging.repaired_crime(spark.read.parquet(f"{root}/crime_offenses.parquet"))
    xy = [parse_coordinate(c).alias(c) for c in ("longitude", "latitude")]
    rows = [("fire", *r) for r in fire.select("incident_number", "address", *xy).collect()]
    rows += [("crime", *r) for r in crime.select("report_number", "_100_block_address", *xy).collect()]
    placed, blocks, evidence = set(), defaultdict(set), defaultdict(set)
    for kind, key, address, x, y in rows:
        if key is None:
            continue
        block = re.sub(r"\s+", " ", address or "").strip().upper()
        number = re.fullmatch(r"([0-9]+) (.+)", block)
        block = f"{int(number[1]) // 100}XX BLOCK OF {number[2]}" if number else block
        block = None if block in ("", "REDACTED") else block
        blocks[kind, key].add(block)
        if x is not None and y is not None and (x, y) != (0, 0):
            placed.add((kind, key))
            if block:
                evidence[block].add((kind, key, x, y))
    got = {tuple(r)[:3]: r for r in placement.locate_unplaced_incidents(spark, root).collect()}
    assert got.keys() == {(*i, b) for i, bs in blocks.items() if i not in placed for b in bs} and got
    for (_, _, block), r in got.items():
        found = evidence.get(block, ())
        assert r.support == len(found)
        if found:
            assert r.longitude == pytest.approx(float(median(e[2] for e in found)), abs=1e-12)
            assert r.latitude == pytest.approx(float(median(e[3] for e in found)), abs=1e-12)
        else:
            assert (r.longitude, r.latitude, r.objectids) == (None, None, [])
    assert any(r.objectids for r in got.values())
