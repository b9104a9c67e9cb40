"""Documents made up for the tests of the text operators."""
import pytest

ODD = [None, "", "   \n", "x", "Ünïcode 😀 text", "same text", "same text", "word " * 30_000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, with columns that clash with names the operators use."""
    return spark.createDataFrame([(i, t, "c", 1, 0.5, "n") for i, t in enumerate(ODD)],
                                 "doc_id long, text string, fingerprint string, n int, score double, band string").cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")
