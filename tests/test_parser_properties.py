"""Generated export texts parse the same in Spark and in the plain-SQL statement of staging."""

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shipmart.functions import parsing as P

WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
SQL = {
    "number": (f"CASE WHEN regexp_full_match(trim(v, {WS}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
               f" THEN TRY_CAST(TRY_CAST(trim(v, {WS}) AS DECIMAL(38,0)) AS BIGINT) END"),
    "dotted_date": (f"CASE WHEN regexp_full_match(trim(v, {WS}), '\\d{{1,2}}\\.\\d{{1,2}}\\.\\d{{4}}') "
                    f"THEN CAST((CASE WHEN year(try_strptime(trim(v, {WS}), '%d.%m.%Y')) >= 1 THEN try_strptime(trim(v, {WS}), '%d.%m.%Y') END) AS DATE) END"),
    "mixed_date": ("COALESCE(CASE WHEN regexp_full_match(v, '\\d{1,2}/\\d{1,2}/\\d{4}') "
                   "THEN CAST((CASE WHEN year(try_strptime(v, '%m/%d/%Y')) >= 1 THEN try_strptime(v, '%m/%d/%Y') END) AS DATE) END, "
                   "CASE WHEN regexp_full_match(v, '\\d{4}/\\d{1,2}/\\d{1,2}') "
                   "THEN CAST((CASE WHEN year(try_strptime(v, '%Y/%m/%d')) >= 1 THEN try_strptime(v, '%Y/%m/%d') END) AS DATE) END, "
                   f"CASE WHEN TRY_CAST(TRY_CAST(trim(v, {WS}) AS DECIMAL(38,0)) AS BIGINT) BETWEEN 1 AND 2958465 "
                   f"THEN DATE '1899-12-30' + CAST(TRY_CAST(TRY_CAST(trim(v, {WS}) AS DECIMAL(38,0)) AS BIGINT) "
                   "AS INTEGER) END)"),
}
SPARK = {"number": P.parse_number, "dotted_date": P.parse_dotted_date, "mixed_date": P.parse_mixed_date}

number_text = st.text(alphabet="0123456789 .-+e,", min_size=0, max_size=12)
dotted_text = st.builds(lambda d, m, y, pad: f"{pad}{d}.{m}.{y}{pad}",
                        st.integers(0, 40).map(str), st.integers(0, 14).map(str),
                        st.integers(0, 12000).map(lambda y: str(y).zfill(4)), st.sampled_from(["", " ", "\t"]))
mixed_text = st.one_of(
    st.builds(lambda m, d, y: f"{m}/{d}/{y}", st.integers(0, 13).map(str), st.integers(0, 32).map(str),
              st.integers(0, 3000).map(str)),
    st.builds(lambda y, m, d: f"{y}/{m}/{d}", st.integers(0, 3000).map(str), st.integers(0, 13).map(str),
              st.integers(0, 32).map(str)),
    st.integers(-5, 3_000_000).map(str),
)


def compare(spark, kind, values):
    values = list(dict.fromkeys(values))
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = dict((r[0], r[1]) for r in df.select("v", SPARK[kind](F.col("v"))).collect())
    con = duckdb.connect()
    con.execute("CREATE TABLE t (v VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?)", [(v,) for v in values])
    want = dict(con.execute(f"SELECT v, {SQL[kind]} FROM t").fetchall())
    assert got == want


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(number_text, min_size=20, max_size=60))
def test_numbers_agree(spark, values):
    compare(spark, "number", values)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(dotted_text, min_size=20, max_size=60))
def test_dotted_dates_agree(spark, values):
    compare(spark, "dotted_date", values)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(mixed_text, min_size=20, max_size=60))
def test_mixed_dates_agree(spark, values):
    compare(spark, "mixed_date", values)
