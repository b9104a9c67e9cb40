"""Small edges of the sinks, name templates and projections."""
import pytest

from fleetlake.operators import filters


def test_projection_names_are_exact(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert filters.project_columns(df, ["c", "a"]).columns == ["c", "a"]
    assert filters.drop_columns(df, ["b"]).columns == ["a", "c"]
    with pytest.raises(ValueError):
        filters.project_columns(df, ["A"])
    with pytest.raises(ValueError):
        filters.drop_columns(df, ["z"])
