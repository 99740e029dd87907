"""Cell cleaning rules: numbers, periods, labels, decoding."""

import datetime as dt

from pyspark.sql import functions as F

from panelstat.functions import cells


def _one(spark, values, fn, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col(df.columns[0]))).collect()]


def test_numbers_every_dot_is_a_thousands_mark(spark):
    got = _one(spark, ["1.234.567", "1.234,5", "-3,5", "1.5", "0", " 12 ", '"7"'],
               lambda c: cells.parse_number(cells.unquote(c)))
    assert got == [1234567.0, 1234.5, -3.5, 15.0, 0.0, 12.0, 7.0]


def test_numbers_markers_and_junk_are_null(spark):
    values = ["..", ".", "", "nan", "1d", "inf", "n/d", "-", None, ",5", "5,"]
    assert _one(spark, values, cells.parse_number) == [None] * len(values)
    status = _one(spark, ["..", "nan", "", "1d", "12"], cells.number_status)
    assert status == ["missing", "missing", "missing", "junk", "number"]


def test_periods(spark):
    codes = ["2024M07", "2024T3", "2024", "2024M7", "2024Q3", "2024M13", "2024T5", "2024m07"]
    freq = _one(spark, codes, cells.period_freq)
    date = _one(spark, codes, cells.period_date)
    assert freq == ["month", "quarter", "year", None, None, None, None, None]
    assert date[:3] == [dt.date(2024, 7, 1), dt.date(2024, 7, 1), dt.date(2024, 1, 1)]
    assert date[3:] == [None] * 5


def test_region_code_is_removed_only_when_two_digits(spark):
    got = _one(spark, ["01 Andalucía", "07  Sierra", "123 X", "Total Nacional", None, "07"],
               lambda c: cells.strip_region_code(cells.clean_label(c)))
    assert got == ["Andalucía", "Sierra", "123 X", "Total Nacional", None, "07"]


def test_labels_strip_unicode_space_and_quotes(spark):
    # Quotes are removed only when they enclose the raw cell.
    got = _one(spark, ['"Pernoctaciones"', "\t x\u00a0", '""', '"a""b"', "   ", ' "q" '], cells.clean_label)
    assert got == ["Pernoctaciones", "x", None, 'a"b', None, '"q"']


def test_decoding_bom_latin1_and_carriage_return(spark):
    rows = [
        (bytearray(b"\xef\xbb\xbfAut\xc3\xb3n;x\r"), 1, "utf-8-bom"),
        (bytearray(b"Aut\xf3n;y"), 2, "latin-1"),
        (bytearray(b"Aut\xc3\xb3n;z\r\r"), 3, "utf-8"),
    ]
    df = spark.createDataFrame(rows, "raw binary, line_no int, enc string")
    got = [r[0] for r in df.select(cells.decode_line(F.col("raw"), F.col("line_no"), F.col("enc"))).collect()]
    assert got == ["Autón;x", "Autón;y", "Autón;z\r"]
