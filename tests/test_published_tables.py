"""Tables written by the publishing jobs read back equal to the jobs' results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitchframe.functions.times import kickoff_utc
from pitchframe.plans import  pages
from pitchframe.sources.tables import read_table


def test_unusable_pages_are_quarantined(spark, sf_small, scratch_dir):
    html = read_table(spark, sf_small, "html_pages")
    pages.quarantine_pages(html, f"{scratch_dir}/bad")
    want = pages.page_triage(html).filter("status != 'ok'").select("page_id", "status")
    got = spark.read.parquet(f"{scratch_dir}/bad").select("page_id", "status")
    assert got.count() == want.count() > 0 and got.exceptAll(want).isEmpty()
    with pytest.raises(pages.BadPagesError):
        pages.page_triage(html, on_error="raise")


def test_kickoffs_in_seconds_may_have_many_digits(spark):
    texts = ["0000001600000000", "253402300799", "253402300800", "9" * 45]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_seconds(kickoff_utc(F.col("t"))).alias("s")).collect()
    assert [r["s"] for r in got] == [1_600_000_000, 253_402_300_799, None, None]
