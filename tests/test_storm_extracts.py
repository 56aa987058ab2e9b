"""Extract files whose headers differ."""

import gzip

from perilscope.sources.storm_extracts import EXTRACT_COLUMNS, read_storm_extracts

NAME = "StormEvents_details-ftp_v1.0_d{}_c20250101.csv.gz"


def test_columns_are_found_by_header(spark, tmp_path):
    with gzip.open(tmp_path / NAME.format(2020), "wt") as out:
        out.write('BEGIN_YEARMONTH,STATE,EVENT_ID,WFO,MAGNITUDE\n202105,ALPHA,42,"A, B",fast\n202106,BETA,43,,1.5\n')
    with gzip.open(tmp_path / NAME.format(2021), "wt") as out:
        out.write("EVENT_ID,STATE\n44,GAMMA\n")
    (tmp_path / "notes.csv").write_text("EVENT_ID\n45\n")
    rows = read_storm_extracts(spark, str(tmp_path))
    assert rows.columns == [*EXTRACT_COLUMNS, "BEGIN_YEARMONTH", "WFO", "source_file"]
    got = {r.EVENT_ID: (r.STATE, r.MAGNITUDE, r.BEGIN_YEARMONTH, r.WFO) for r in rows.collect()}
    assert got == {42: ("ALPHA", None, "202105", "A, B"), 43: ("BETA", 1.5, "202106", None), 44: ("GAMMA", None, None, None)}


def test_no_file_gives_no_rows(spark, tmp_path):
    rows = read_storm_extracts(spark, str(tmp_path))
    assert rows.columns == [*EXTRACT_COLUMNS, "source_file"] and rows.count() == 0
