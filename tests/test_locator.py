"""Table locators: the Python parser and the column expressions agree."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wharf.plans.locator import locator_parts, parse_locator

part = st.sampled_from(["ods", "ODS", "log_daily", "p_202604", "sp_web", "*", "a,b", ""])


@settings(max_examples=30, deadline=None)
@given(st.lists(part, min_size=0, max_size=5), st.sampled_from(["table://", "tables://", "table:/"]))
def test_parsers_agree(spark, parts, scheme):
    url = scheme + "/".join(parts)
    row = spark.createDataFrame([(url,)], "url string").select(*locator_parts("url")).first()
    try:
        loc = parse_locator(url)
    except ValueError:
        assert row.url_db is None or row.url_table is None
        return
    assert (row.url_db, row.url_table) == (loc.db, loc.table)
    assert (row.url_pri is None) == (not loc.primary)
    assert (row.url_sub is None) == (not loc.sub)
    if row.url_pri is not None:
        assert tuple(row.url_pri.split(",")) == loc.primary


def test_locator_examples():
    loc = parse_locator("table://ods/log_daily/p_202605/sp_mobile,sp_mini")
    assert (loc.db, loc.table, loc.primary, loc.sub) == ("ods", "log_daily", ("p_202605",), ("sp_mobile", "sp_mini"))
    assert parse_locator("table://ODS/LOG_DAILY/*/sp_web").primary == ()
    for bad in ("table://ods", "table://ods/t/a/b/c", "tables://ods/t", "", "table://ods/*", "table://*/t"):
        with pytest.raises(ValueError):
            parse_locator(bad)
