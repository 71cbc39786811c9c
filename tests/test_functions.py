"""Column helpers against hand-written edge cases."""

from pyspark.sql import functions as F

from strata.functions import (
    clean_first_name,
    clean_last_name,
    json_map,
    map_string_array,
    normalize_address,
    parse_bool,
    parse_date,
    parse_date_strict,
    parse_double,
    parse_int,
    path_date,
    split_full_name,
)


def _one(spark, values, fn, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_last_name(spark):
    assert _one(spark, ["  ann lEE PhD ", "MD", "Lee Jr.", "O'NEIL", None, "\tann\tlee "], clean_last_name) == [
        "Lee", None, "Jr.", "O'neil", None, "Lee",
    ]


def test_first_name(spark):
    assert _one(spark, ["mr. JOHN", "Mrs.", "Dr. Ann", "   ", "MR  mary ann"], clean_first_name) == [
        "John", None, "Dr.", None, "Mary",
    ]


def test_split_full_name(spark):
    df = spark.createDataFrame(
        [("Mr. john q SMITH MD",), ("Ann",), ("Mr.",), (None,), ("Ann  Lee",), ("\t mrs  Eva Novak \n",)], "s string"
    )
    first, last = split_full_name("s")
    rows = [tuple(r) for r in df.select(first, last).collect()]
    assert rows == [
        ("John Q", "Smith"), (None, None), (None, None), (None, None), ("Ann ", "Lee"), (" Eva", "Novak"),
    ]


def test_normalize_address(spark):
    assert _one(
        spark, ["12 oak st, lake town, ny 10001", "a, b", "a,b,c,d", "  1 elm st, x y,  ca 1 ", None], normalize_address
    ) == ["12 Oak St, Lake Town, NY 10001", None, "A,B,C", "1 Elm St, X Y,  CA 1", None]


def test_parse_int(spark):
    assert _one(spark, ["12", " -7 ", "+3", "12.7", "abc", "   ", "99999999999", None, "\t5"], parse_int) == [
        12, -7, 3, None, None, None, None, None, None,
    ]


def test_parse_double(spark):
    assert _one(spark, ["12.5", "1e3", " -201.0 ", "12,50", "n/a", "NaN", ".5", "   ", None], parse_double) == [
        12.5, 1000.0, -201.0, None, None, None, 0.5, None, None,
    ]


def test_parse_dates(spark):
    import datetime as dt

    vals = ["2024-01-15", " 2024-01-15 ", "2024/01/15", "15-01-2024", "2024-02-30", "Feb 2024", "   ", None]
    assert _one(spark, vals, parse_date) == [dt.date(2024, 1, 15), dt.date(2024, 1, 15), None, None, None, None, None, None]
    assert _one(spark, vals, parse_date_strict) == [dt.date(2024, 1, 15)] + [None] * 7


def test_parse_bool(spark):
    vals = ["True", "true", "1", "yes", "Y", " t ", "False", "no", "0", "N", "N/A", "   ", None]
    assert _one(spark, vals, parse_bool) == [True] * 6 + [False] * 4 + [None] * 3


def test_path_date(spark):
    import datetime as dt

    vals = ["/l/agents/2024/01/03/a.csv", "/l/agents/2024.01.03/a.csv", "/l/claims/c.csv", "/l/a/2024/02/30/x.csv"]
    assert _one(spark, vals, path_date) == [dt.date(2024, 1, 3), None, None, None]


def test_json_nested_array(spark):
    # Made-up metadata values: a nested array, the same array as escaped text, a missing key, broken JSON.
    vals = ['{"languages":["en","de"]}', '{"languages":"[\\"en\\",\\"de\\"]"}', '{"other":1}', "{languages: en", None]
    out = _one(spark, vals, lambda c: map_string_array(json_map(c), "languages"))
    assert out == [["en", "de"], ["en", "de"], None, None, None]
