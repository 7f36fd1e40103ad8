"""The Spark value rules and their SQL statements agree on generated text,
including near misses (bad days, extra digits, stray characters, spaces)."""

from __future__ import annotations

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from leasehold.functions.rules import parse_date, parse_money
from leasehold.functions.sql import sql_date, sql_money

_digits = st.text(alphabet="0123456789", min_size=1, max_size=5)
_sep = st.sampled_from(["-", "/", ".", "", "--"])
_tail = st.sampled_from(["", " 10:11:12", "T23:59:59+03:00", " 00:00:00.000", "T", " x", "x", "\n", " 10:00\n"])
_pad = st.sampled_from(["", " ", "  ", "\t", "\n"])

date_text = st.one_of(
    st.builds(lambda p, y, s1, m, s2, d, t, q: f"{p}{y}{s1}{m}{s2}{d}{t}{q}",
              _pad, _digits, _sep, _digits, _sep, _digits, _tail, _pad),
    st.builds(lambda y, m: f"{y}-{m}", _digits, _digits),
    st.text(alphabet="0123456789-/T: .ab\n\t", max_size=16),
)
money_text = st.one_of(
    st.builds(lambda p, sign, a, sep, b, dot, c, q: f"{p}{sign}{a}{sep}{b}{dot}{c}{q}",
              _pad, st.sampled_from(["", "-", "+"]), _digits, st.sampled_from(["", ","]),
              st.text(alphabet="0123456789", max_size=4), st.sampled_from(["", ".", ","]),
              st.text(alphabet="0123456789", max_size=3), _pad),
    st.text(alphabet="0123456789,.- \n", max_size=12),
)


def _compare(spark, values, spark_rule, sql_rule):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(spark_rule("s")).collect()]
    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INTEGER, s VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(values)))
    want = [r[0] for r in con.execute(f"SELECT {sql_rule('s')} FROM t ORDER BY i").fetchall()]
    bad = [(v, g, w) for v, g, w in zip(values, got, want) if g != w]
    assert not bad, bad[:5]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(date_text, min_size=200, max_size=200))
def test_date_rule_matches_its_sql(spark, values):
    _compare(spark, values, parse_date, sql_date)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(money_text, min_size=200, max_size=200))
def test_money_rule_matches_its_sql(spark, values):
    _compare(spark, values, parse_money, sql_money)
