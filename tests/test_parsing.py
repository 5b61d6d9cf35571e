"""Text parsers agree with plain-Python rules on generated strings."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from rowsmith.operators.clean import lenient_standardize
from rowsmith.specs import BADGE_ATTR_STRINGS
from tests import brute as B
from tests.compare import normalized

_NUMBERS = st.one_of(
    st.integers(-(2**64), 2**64).map(str),
    st.text(alphabet="0123456789+- .e\t\x00", max_size=12),
    st.sampled_from(["12.0", "n/a", "gold", "III", "", " 2 ", "3000000000", "+7", "-0", "٣"]),
)
_DATES = st.one_of(
    st.builds(
        lambda y, mo, d, sep, h, mi, s, frac: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}",
        st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["T", " ", "t", "  "]),
        st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
        st.sampled_from(["", ".1", ".123", ".123456", ".1234567", "."]),
    ),
    st.builds(lambda y, mo, d: f"{y:04d}-{mo:02d}-{d:02d}", st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32)),
    st.sampled_from(["unknown", "", "15/05/2016", " 2016-05-02 ", "2016-05-02T05:20"]),
)
_FLAGS = st.one_of(st.text(alphabet="truefalsyn01 TFYN", max_size=6), st.sampled_from(["True", "FALSE", " yes ", ""]))
_ROW = st.tuples(
    st.one_of(st.none(), _NUMBERS), st.one_of(st.none(), _NUMBERS), st.one_of(st.none(), st.text(max_size=5)),
    st.one_of(st.none(), _DATES), st.one_of(st.none(), _NUMBERS), st.one_of(st.none(), _FLAGS),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(_ROW, min_size=1, max_size=20))
def test_lenient_standardize_matches_rules(spark, rows):
    df = spark.createDataFrame(rows, BADGE_ATTR_STRINGS)
    got = [tuple(r) for r in lenient_standardize(df).collect()]
    keys = ["_Id", "_UserId", "_Name", "_Date", "_Class", "_TagBased"]
    want = [B.lenient_row(dict(zip(keys, r))) for r in rows]
    assert normalized(got) == normalized(want)
