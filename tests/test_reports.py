"""Reports with expected values worked out by hand, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from perilscope.operators.checks import apply_checks, flagged_rows, valid_rows
from perilscope.plans.feeds import payload_feature_counts
from perilscope.plans.quality import flag_counts, quarantine_rate_row, table_counts_row
from perilscope.plans.storms import STORM_RULES
from tests.builders import  storm, storm_rows

FILE = "StormEvents_details-ftp_v1.0_d2024_c20240601.csv.gz"
NOON = dt.datetime(2024, 6, 1, 12)


def test_quarantine_reports(spark):
    begin = "01-MAY-24 10:00:00"
    rows = storm_rows(spark, [
        storm(1, "ALPHA", begin, FILE), storm(2, "ALPHA", begin, FILE), storm(3, "ALPHA", begin, FILE, magnitude=900.0),
        storm(4, "", begin, FILE), storm(None, "ALPHA", None, FILE),
    ])
    checked = apply_checks(rows, STORM_RULES)
    bronze, quarantine = valid_rows(checked), flagged_rows(checked)
    # A warning (3) is stored in both, the two rows with errors only in the quarantine.
    assert tuple(table_counts_row(bronze, quarantine).first()) == (3, 3)
    assert tuple(quarantine_rate_row(bronze, quarantine).first()) == (3, pytest.approx(50))
    assert tuple(quarantine_rate_row(bronze.limit(0), quarantine.limit(0)).first()) == (0, None)
    assert sorted((r.criticality, r.flag_count) for r in flag_counts(quarantine).collect()) == [("error", 1)] * 3 + [("warn", 1)]
