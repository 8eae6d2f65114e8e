from recspark.functions import is_decimal_text, is_integer_text, split_fields, trim_control
from recspark.functions.sql import register_functions


def test_trim_strips_control_characters(spark):
    df = spark.createDataFrame([("\t Drama \r",), ("  ",), ("a b",)], "s string")
    got = [r[0] for r in df.select(trim_control("s")).collect()]
    assert got == ["Drama", "", "a b"]


def test_split_drops_trailing_empty_fields_only(spark):
    df = spark.createDataFrame([("a,b,,c,,",), ("a,,\r",), ("",)], "s string")
    got = [r[0] for r in df.select(split_fields("s")).collect()]
    assert got == [["a", "b", "", "c"], ["a", "", "\r"], [""]]


def test_number_spellings(spark):
    cases = ["8", "+5", "-1", "8.0", "1e3", "7.5.1", "12a", "x", "8.", "", "99999999999999999999"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    rows = df.select("s", is_integer_text("s").alias("i"), is_decimal_text("s").alias("d")).collect()
    got = {r.s: (r.i, r.d) for r in rows}
    assert got["8"] == (True, True)
    assert got["+5"] == (True, True)
    assert got["-1"] == (True, True)
    assert got["8.0"] == (False, True)
    assert got["1e3"] == (False, True)
    for bad in ("7.5.1", "12a", "x", "8.", ""):
        assert got[bad] == (False, False)
    assert got["99999999999999999999"][0] is False


def test_sql_function_matches_column_expression(spark):
    register_functions(spark)
    got = spark.sql("SELECT year_month(1262289600, 'UTC'), year_month(1262289600, 'Asia/Shanghai')").first()
    assert tuple(got) == (200912, 201001)
