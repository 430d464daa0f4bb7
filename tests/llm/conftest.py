import pytest
from pyspark.sql import functions as F

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_documents(spark):
    """Build documents from (doc_id, text, lang, source) with extra columns named like the operators' own."""

    def make(rows):
        frame = spark.createDataFrame([(i, t, la, s, len(t or "")) for i, t, la, s in rows], COLUMNS)
        names = ("id", "tag", "key", "lines", "digest", "suspect", "body", "row", "word", "bits", "n", "lang_pred", "score")
        return frame.withColumns({name: F.lit("extra") for name in names})

    return make


@pytest.fixture(scope="session")
def odd_documents(make_documents):
    """Made-up documents: null and empty texts, null ids and values, repeated rows, copies and one very long text."""
    prose = "The quick brown fox jumps over the lazy dog and runs away from the old farm house"
    return make_documents(
        [
            (1, prose, "en", "web"),
            (2, prose.upper(), "en", "web"),
            (3, prose + " today", "en", None),
            (4, None, None, None),
            (5, "", "en", "web"),
            (6, "   \n\t\n", None, "web"),
            (7, "Der schnelle braune Fuchs springt über den faulen Hund\nLine that is repeated", "de", "books"),
            (8, "Ärger\n  line THAT is repeated \nshort\nshort", "de", "books"),
            (8, "Ärger\n  line THAT is repeated \nshort\nshort", "de", "books"),
            (None, "Line that is repeated\nund mehr", "de", "books"),
            (10, "12345 !!! ???", "en", "web"),
            (11, "word " * 60_000 + "end", "en", "web"),
        ]
    )
