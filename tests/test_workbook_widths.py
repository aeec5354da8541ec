"""Cells of workbooks that differ in width; the rows are made up for the test."""

from carefabric.sources.workbooks import named_columns, widest_row


def test_rows_of_different_widths_load_together(spark):
    rows = [(0, list("abcdefgh")), (1, [*"abcdefgh", "extra"]), (2, ["a"]), (3, None)]
    cells = spark.createDataFrame(rows, "row_ord long, values array<string>")
    names = ["c1", "c2", "c3", "c4", "c5", "c6", "c7", "c8"]
    found = named_columns(cells, names, widest_row(cells) - len(names)).orderBy("row_ord").collect()
    assert found[0].asDict() == {"row_ord": 0, **dict(zip(names, "abcdefgh")), "col_9": None}
    assert [r["col_9"] for r in found] == [None, "extra", None, None] and [r["c2"] for r in found] == ["b", "b", None, None]
