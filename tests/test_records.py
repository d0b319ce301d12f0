"""Decoding rules on small hand-written records, including the awkward ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from landfall import schemas
from landfall.functions import records
from landfall.sources.files import typed_customers

# Made-up customer lines covering each rejection rule and the quoting rule.
CUSTOMER_LINES = [
    "1,Ada,Lane,34,Pilot",
    "2,Bo,,41,",
    "3,Cy,Reed,,Nurse",
    ",Di,Moss,29,Chef",
    "5,,Nash,52,Judge",
    "x6,Ed,Ott,30,Actor",
    "7,Flo,Pike,old,Coach",
    "8,Gus,Quin,40000,Clerk",
    "9,Hal,Ray,45",
    "10,Ivy,Sol,38,Vet,extra",
    '11,Jo,"Tam, Jr",34,Writer',
    "",
    "12, Kit ,Uhl,27,Baker",
    "13,Lu,Voss, 31,Tutor",
    "14,Mo,Ng,+22,Cook\r",
    "\r",
]

# Made-up transaction lines in delimited-text-table form.
TXN_LINES = [
    "1,03-05-2024,11,40.33,Games,Dice,Reno,Nevada,credit",
    "2,03-05-2024,12,abc,Games,Dice,Reno,Nevada,cash",
    "3,03-06-2024,13,5.5,Games",
    "4,03-06-2024,14,7.25,Games,Dice,Reno,Nevada,cash,extra",
    "5,03-07-2024,\\N,1.0,\\N,,Reno,Nevada,cash",
    '6,03-07-2024,16,2.0,"Toys, Kids",Kite,Reno,Nevada,cash',
    "",
    "007,03-08-2024, 17,003.50,Games,Dice,Reno,Nevada,cash",
    "8.9,03-08-2024,3000000000, 4.5,Games,Dice,Reno,Nevada,cash\r",
]


def _lines(spark, lines):
    return spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, line string")


def test_typed_customer_read_keeps_only_well_formed(spark):
    got = typed_customers(_lines(spark, CUSTOMER_LINES), "line", ["line_id"]).collect()
    ids = sorted((r["id"] is None, r["id"] or 0) for r in got)
    assert [i for _, i in ids] == [1, 2, 3, 5, 11, 12, 14, 0]
    by_id = {r["id"]: r for r in got}
    assert by_id[11]["custlname"] == "Tam, Jr"
    assert by_id[12]["custfname"] == " Kit "
    assert by_id[14]["custage"] == 22 and by_id[14]["custprofession"] == "Cook"
    assert by_id[2]["custlname"] is None and by_id[2]["custprofession"] is None
    assert by_id[5]["custfname"] is None


def test_kept_set_does_not_depend_on_projection(spark):
    df = typed_customers(_lines(spark, CUSTOMER_LINES), "line", ["line_id"])
    assert df.select("id").count() == df.count() == len(df.collect())


def test_rejections_carry_first_failing_rule(spark):
    d = records.decode_customer_lines(_lines(spark, CUSTOMER_LINES), "line", ["line_id"])
    got = {r["line_id"]: (r["blank"], r["reason"], r["field_count"]) for r in d.collect()}
    assert got[5][1] == "bad_id"
    assert got[6][1] == "bad_age"
    assert got[7][1] == "bad_age"
    assert got[8] == (False, "field_count", 4)
    assert got[9] == (False, "field_count", 6)
    assert got[11][0] and got[11][1] is None
    assert got[13][1] == "bad_age"
    assert got[15][0]


def test_raw_split_pads_and_cuts(spark):
    raw = records.split_raw_customers(_lines(spark, CUSTOMER_LINES), "line", ["line_id"])
    rows = {r["line_id"]: r for r in raw.collect()}
    assert len(rows) == len(CUSTOMER_LINES) - 2
    assert rows[8]["_c4"] is None and rows[8]["_c3"] == "45"
    assert rows[9]["_c4"] == "Vet"
    assert rows[10]["_c2"] == "Tam, Jr"


def test_text_table_rules(spark):
    d = records.decode_transactions(_lines(spark, TXN_LINES), "line", ["line_id"])
    rows = {r["line_id"]: r for r in d.collect()}
    assert rows[1]["amount"] is None
    assert rows[2]["product"] is None and rows[2]["spendby"] is None
    assert rows[3]["spendby"] == "cash"
    assert rows[4]["custno"] is None and rows[4]["category"] is None and rows[4]["product"] == ""
    assert rows[5]["category"] == '"Toys' and rows[5]["spendby"] == "Nevada"
    assert all(rows[6][c] is None for c in schemas.TRANSACTION_FIELDS)
    assert rows[7]["txnno"] == 7 and rows[7]["custno"] is None and rows[7]["amount"] == 3.5
    assert rows[8]["txnno"] == 8 and rows[8]["custno"] is None and rows[8]["amount"] == 4.5
    assert rows[8]["spendby"] == "cash\r"


def test_history_text_round_trips(spark):
    d = records.decode_transactions(_lines(spark, TXN_LINES), "line", ["line_id"])
    text = d.select("line_id", records.history_text().alias("value"))
    back = records.decode_transactions(text, "value", ["line_id"])
    a = sorted(tuple(r) for r in d.collect())
    b = sorted(tuple(r) for r in back.collect())
    assert a == b
    rendered = {r["line_id"]: r["value"] for r in text.collect()}
    assert rendered[6] == ",".join(["\\N"] * 9)
    assert rendered[0] == "1,03-05-2024,11,40.33,Games,Dice,Reno,Nevada,credit"
    assert rendered[7].startswith("7,03-08-2024,\\N,3.5,")


def test_plain_double_text_has_no_exponent(spark):
    df = spark.createDataFrame([(1e7,), (12.0,), (0.0001,), (-39.53,)], "v double")
    got = [r[0] for r in df.select(records.plain_double_text("v")).collect()]
    assert got == ["10000000.0", "12.0", "0.0001", "-39.53"]


def test_transaction_dates(spark):
    df = spark.createDataFrame([("03-05-2024",), ("2024-03-05",), ("02-30-2024",), ("3-5-2024",),
                                ("",), (None,)], "d string")
    got = [r[0] for r in df.select(records.transaction_date("d")).collect()]
    assert [str(x) if x else None for x in got] == ["2024-03-05", "2024-03-05", None, None,
                                                     None, None]


def test_daily_file_date(spark):
    df = spark.createDataFrame([("custs_030524",), ("custs_023024",), ("custs_2024-03-05",),
                                ("custs_030524.tmp",)], "n string")
    got = [r[0] for r in df.select(records.daily_file_date("n")).collect()]
    assert [str(x) if x else None for x in got] == ["2024-03-05", None, None, None]


def test_normalized_trims_space_tab_cr(spark):
    df = spark.createDataFrame([(" a\t\r",), ("\t \r",), (None,)], "s string")
    assert [r[0] for r in df.select(records.normalized("s")).collect()] == ["a", None, None]


def test_no_python_in_decode_plans(spark):
    d = records.decode_transactions(_lines(spark, TXN_LINES), "line", ["line_id"])
    c = typed_customers(_lines(spark, CUSTOMER_LINES), "line", ["line_id"])
    for df in (d, c):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_do_not_duplicate_the_customer_decode(spark):
    c = typed_customers(_lines(spark, CUSTOMER_LINES), "line", ["line_id"]).where(
        F.col("id").isNotNull())
    plan = c._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_schema_driven_decoders_with_other_separators(spark):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    # Made-up pipe-separated records: good, bad number, wrong width, quoted separator.
    lines = _lines(spark, ['1|a|2.5', '2|b|x', '3|c', '4|"d|e"|1e2', ''])
    d = records.decode_csv_lines(lines, "line", schema, ["line_id"], sep="|")
    got = {r["line_id"]: (r["reason"], r["k"], r["name"], r["score"]) for r in d.collect()}
    assert got[0] == (None, 1, "a", 2.5)
    assert got[1][0] == "bad_score" and got[2][0] == "field_count"
    assert got[3] == (None, 4, "d|e", 100.0)
    t = records.decode_text_table(_lines(spark, ['7.9|x| 3.5 ', '\\N|y|n/a']), "line", schema,
                                  ["line_id"], sep="|")
    rows = {r["line_id"]: (r["k"], r["name"], r["score"]) for r in t.collect()}
    assert rows == {0: (7, "x", 3.5), 1: (None, "y", None)}


def test_numbers_keep_their_integer_part(spark):
    cells = {"123.": 123, ".5": 0, "-.5": 0, "+7.9": 7, "-7.9": -7, ".": None, "1.2.3": None, "": None, " 1": None,
             "+": None, "2147483648": None, "12": 12}
    lines = spark.createDataFrame([(c,) for c in cells], "line string").withColumn("cell", F.col("line"))
    assert {r.cell: r.txnno for r in records.decode_transactions(lines, "line", ["cell"]).collect()} == cells


def test_case_folding_unites_exactly_what_differs_by_case(spark):
    letters = [chr(i) for i in range(1, 0x1E944) if not 0xD800 <= i < 0xF900]
    pairs = [(c, c.casefold()) for c in letters if c.isalpha() or c != c.casefold()]
    pairs += [("ΝΙΚΟΣ νικος", "νικοσ νικοσ"), ("Weiſs WEISS weiß", "weiss weiss weiss"), ("É", "é")]
    rows = spark.createDataFrame(pairs, "c string, folded string").select(
        "folded", records.case_folded("c").alias("own"), records.case_folded("folded").alias("other")).collect()
    assert all(r.own == r.other for r in rows)
    assert len({r.own for r in rows}) == len({r.folded for r in rows})
