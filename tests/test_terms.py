"""Term-name parsing: the array-free expressions against the plain split reading."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortlens.functions import terms as T

PIECES = ["Fall", "Winter", "Spring", "Summer", "fall", "2014", "2015", "", "x", "1149.0"]


def python_reading(name):
    if name is None:
        return None, None, False, None
    parts = name.split(" ")
    season = parts[0]
    second = parts[1] if len(parts) > 1 else None
    try:
        year = int(second) if second is not None and second.strip() == second else None
    except ValueError:
        year = None
    off = any(w in name for w in ("Spring", "Winter", "Summer"))
    academic = None if year is None else (year - 1 if off else year)
    return season, second, off, academic


names = st.one_of(
    st.none(),
    st.lists(st.sampled_from(PIECES), min_size=1, max_size=4).map(" ".join),
    st.text(alphabet=" FallSpring0129.", max_size=12),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(names, min_size=1, max_size=30))
def test_parsing_matches_split(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select(
        T.season("t"), T.second_piece("t"), T.off_season("t"), T.academic_year("t"),
        T.name_piece("t", 0), T.name_piece("t", 1),
        F.coalesce(F.col("t").rlike(T.OFF_SEASON_PATTERN), F.lit(False)),
    ).collect()
    for v, row in zip(values, got):
        season, second, off, academic = python_reading(v)
        assert (row[0], row[1], row[2]) == (season, second, off)
        assert (row[4], row[5], row[6]) == (season, second, off)
        assert row[3] == academic
