"""The live registry under late, repeated and reordered files and a restart; all lines are made up."""

import datetime
import random

import pytest

from carefabric.sources.tables import FACILITY_FIELDS, SCHEMAS
from carefabric.streaming.deliveries import lines_stream
from carefabric.streaming.live import current_registry, start_live_registry

OLD, MIDDLE, NEW = (f"etalab-cs-{stamp}.csv" for stamp in ("20181101-0400", "20190101-0400", "20190301-0400"))


def facility(number, owner, name):
    return ";".join(["structureet", number, owner, name, *[""] * (len(FACILITY_FIELDS) - 4)])


FILES = {
    OLD: ["finess;header", facility("n1", "o1", "old one"), facility("n3", "o1", "only in the old file"), "geolocalisation;n1;1;1;1,X,LAMBERT_93;2018-01-01"],
    MIDDLE: [facility("n1", "o2", "first"), facility("n1", "o2", "last of the file"), facility("n2", "o2", "two"),
             "geolocalisation;n2;5;5;s;2019-01-01", "geolocalisation;n2;6;6;s;2019-01-01", "geolocalisation;n9;7;7;s;2019-01-01"],
    NEW: [facility("n2", "o3", "newest two"), facility("", "o3", "no number"), "structureet;cut off"],
}
EXPECTED = {("n0", "o0", "stock", "etalab-cs-20181011-0450.csv", 3.0, None), ("n1", "o2", "last of the file", MIDDLE, 1.0, OLD),
            ("n2", "o3", "newest two", NEW, 5.0, MIDDLE), ("n3", "o1", "only in the old file", OLD, None, None), ("n9", None, None, None, 7.0, MIDDLE)}


@pytest.mark.parametrize("arrivals", [[OLD, MIDDLE, NEW], [NEW, OLD, OLD, MIDDLE, NEW]])
def test_any_order_of_files_and_a_restart_give_the_same_registry(spark, tmp_path, arrivals):
    stock = spark.createDataFrame([(0, "etalab-cs-20181011-0450.csv", "structureet", "n0", "o0", "stock", *[None] * 28)], SCHEMAS["registry_facilities"])
    geo = spark.createDataFrame([(1, "etalab-cs-20181011-0450.csv", "geolocalisation", "n0", 3.0, 3.0, "s", None)], SCHEMAS["registry_geo"])
    inbox, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    now = datetime.datetime(2019, 6, 1)
    assert current_registry(stock, geo, out).count() == 1
    for n, name in enumerate(arrivals):
        lines = [(k, name, k, bytearray(line.encode()), now) for k, line in enumerate(FILES[name])]
        random.Random(n).shuffle(lines)
        spark.createDataFrame(lines, SCHEMAS["registry_lines"]).write.parquet(f"{inbox}/{n}")
        if n != 1:   # every start goes on where the last one stopped
            start_live_registry(lines_stream(spark, f"{inbox}/*"), out, checkpoint).awaitTermination()
            assert current_registry(stock, geo, out).count() > 1
    rows = current_registry(stock, geo, out).select("nofinesset", "nofinessej", "rs", "source", "coordxet", "geo_source").collect()
    assert {(r[0], r[1], r[2], r[3], r[4], r[5] if r[0] != "n0" else None) for r in rows} == EXPECTED and len(rows) == len(EXPECTED)
