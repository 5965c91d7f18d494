from decimal import Decimal

from pyspark.sql import functions as F

from cityblotter.functions.parse import parse_coordinate, parse_timestamp
from cityblotter.operators.conform import repair_shifted_columns
from cityblotter.operators.dedup import dedup_by_key
from cityblotter.schemas import CRIME_COLUMNS


def test_timestamps_parse_only_iso_text(spark):
    rows = [("2020-01-01T10:11:12.000",), ("2020-01-01 10:11:12",), ("2023-02-30T00:00:00",), ("N/A",), ("",),
            (None,), ("02/05/2020 10:10:00 AM",), ("2020-1-1T00:00:00",), ("2020-01-01T24:00:00",), ("A",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_timestamp("s")).collect()]
    assert [g is not None for g in got] == [True, True] + [False] * 8
    assert str(got[0]) == "2020-01-01 10:11:12"


def test_coordinates_plain_or_exponent(spark):
    rows = [("47.6",), ("0E-9",), ("-122.335",), ("NaN",), ("123456.1",), ("-122.1.2",), (None,), ("",), ("1e3",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_coordinate("s")).collect()]
    assert got[0] == Decimal("47.6") and got[1] == 0 and got[2] == Decimal("-122.335")
    assert got[3:8] == [None] * 5
    assert got[8] == Decimal(1000)


def _crime_row(**kw):
    return tuple(kw.get(c) for c in CRIME_COLUMNS)


def test_repair_restores_shifted_rows_and_keeps_others(spark):
    straight = _crime_row(report_number="R1", offense_id="1", offense_start_datetime="2020-01-01T00:00:00",
                          report_datetime="2020-01-01T01:00:00", group_a_b="A", crime_against_category="PERSON",
                          offense_parent_group="G", offense="O", offense_code="C", precinct="P", sector="S", beat="B",
                          mcpp="M", _100_block_address="1XX BLOCK OF A ST", longitude="-122.3", latitude="47.6",
                          offense_end_datetime="2020-01-01T00:30:00")
    vals = list(straight)
    # Shifted layout: the end time sits at position 3, positions 4..16 hold the values of 3..15.
    shifted = vals[:3] + [vals[16]] + vals[3:16]
    redacted = list(shifted)
    redacted[16] = "0E-9"
    blind = list(shifted)
    blind[16] = None
    df = spark.createDataFrame([straight, tuple(shifted), tuple(redacted), tuple(blind)], ", ".join(f"{c} string" for c in CRIME_COLUMNS))
    out = repair_shifted_columns(df, "report_datetime", "offense_end_datetime").collect()
    assert tuple(out[0]) == straight
    assert tuple(out[1]) == straight
    assert out[2]["latitude"] == "0E-9" and out[2]["offense_end_datetime"] == vals[16]
    assert tuple(out[3]) == tuple(blind)


def test_dedup_null_keys_collapse_and_lowest_order_survives(spark):
    df = spark.createDataFrame([(None, "3", "x"), (None, "1", "y"), ("R", "9", "a"), ("R", "2", "b")],
                               "report_number string, offense_id string, v string")
    out = {r["report_number"]: (r["offense_id"], r["v"]) for r in
           dedup_by_key(df, ["report_number"], order=["offense_id"]).collect()}
    assert out == {None: ("1", "y"), "R": ("2", "b")}


def test_dedup_prefers_rows_with_values(spark):
    df = spark.createDataFrame([("F1", None, "a"), ("F1", "2020", None), ("F1", "2020", "z")], "k string, t string, v string")
    assert [tuple(r) for r in dedup_by_key(df, ["k"], order=["t"]).collect()] == [("F1", "2020", "z")]


def test_shift_then_repair_is_identity_on_landed_rows(spark, tiny):
    from cityblotter.plans.staging import repaired_crime

    landed = spark.read.parquet(f"{tiny}/crime_offenses.parquet")
    rep = repaired_crime(landed, flag="_shifted")
    # A repaired row never still ends in a number unless its latitude was missing (left as it was).
    left = rep.where(F.col("_shifted")).where(F.col("offense_end_datetime").rlike("^[0-9.E-]+$")).count()
    assert left == 0
