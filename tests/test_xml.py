"""XML builders: nesting and absent content."""

from pyspark.sql import functions as F

from carefabric.functions.xml import value_element, wrap


def test_nested_elements_name_their_content_once(spark):
    nested = wrap("a", F.concat(wrap("b", wrap("c", value_element("d", F.col("content")))), value_element("e", F.col("other"))))
    assert str(nested).count("content") == 1
    rows = spark.createDataFrame([("<a></a>", None), (None, "1"), (None, None), ("", None)], "content string, other string")
    assert [r[0] for r in rows.select(nested).collect()] == [
        '<a><b><c><d value="&lt;a&gt;&lt;/a&gt;"/></c></b></a>', '<a><e value="1"/></a>', "", '<a><b><c><d value=""/></c></b></a>']
