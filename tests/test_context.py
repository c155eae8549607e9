"""Context-state queries against reference SQL on the landed tables."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same_rows
from thermowatch.plans import context_sql


def test_unregistered_reporters_match_reference(spark, medium_dir):
    from thermowatch.plans import reports

    df = reports.unregistered_reporters(spark, medium_dir)
    assert_same_rows(df, medium_dir, context_sql.UNREGISTERED_REPORTERS_SQL)
