from pyspark.sql import functions as F

from terrace.functions import amount_band, is_valid_email, normalize_email, parse_amount
from terrace.functions.emails import find_addresses

VALID = ["a@b.c", "a@b.c@d", "a@..c", "a b@c d.e f", " a@b.c"]
INVALID = [None, "", "a@b", "a@b.", "a@.c", "a@@b.c", "@a@b.c", "a@b@c.d"]


def test_email_shape(spark):
    rows = [(v,) for v in VALID + INVALID]
    got = spark.createDataFrame(rows, "e string").select("e", is_valid_email("e").alias("ok")).collect()
    assert {r.e: r.ok for r in got} == {**{v: True for v in VALID}, **{v: False for v in INVALID}}


def test_normalize_email_trims_spaces_and_tabs_only(spark):
    rows = [(" \tAnn@X.io\t ",), ("\nann@x.io",), (None,), ("ΣΑΣ@X.io",)]
    got = [r[0] for r in spark.createDataFrame(rows, "e string").select(normalize_email("e")).collect()]
    assert got == ["ann@x.io", "\nann@x.io", None, "σας@x.io"]


def test_lower_is_full_unicode_lowercase(spark):
    # Made-up names with the characters whose lower-casing differs between engines.
    names = ["İlkay", "ΟΔΥΣΣΕΑΣ ΚΑΛΟΣ", "STRAẞE", "Σ"]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string").select(F.lower("n")).collect()]
    assert got == [n.lower() for n in names]


def test_amount_parsing(spark):
    cases = {"123.45": "123.45", " -12.00 ": "-12.00", "7": "7.00", "1.5": "1.50", "1,234.56": None,
             "12,50": None, "n/a": None, "": None, None: None, "1.234": None, "\t5": None, "+5": None}
    rows = spark.createDataFrame([(k,) for k in cases], "a string").select(
        "a", parse_amount("a").cast("string").alias("v")).collect()
    assert {r.a: r.v for r in rows} == cases


def test_amount_bands_lower_bound_inclusive(spark):
    values = [-0.01, 0.0, 9.99, 10.0, 25.0, 50.0, 100.0, 250.0, 500.0, 999.99, 1000.0]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double")
           .select(amount_band(F.col("v").cast("decimal(14,2)"))).collect()]
    assert got == ["<0", "0-10", "0-10", "10-25", "25-50", "50-100", "100-250", "250-500", "500-1000",
                   "500-1000", "1000+"]


def test_addresses_are_found_in_running_text(spark):
    # Made-up texts.
    texts = ["mailto:Jo@a.example.", "a@b a@@b.c a@.c @a.b", "x@y.z,X@Y.Z <..q+1@w.v..>", "", None, "z" * 100_000]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(find_addresses("t")).collect()
    assert [r[0] for r in rows] == [["jo@a.example"], [], ["x@y.z", "q+1@w.v"], [], [], []]
