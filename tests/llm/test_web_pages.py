"""Text and links of web pages made up for the tests, among them pages that never close what they open."""

from __future__ import annotations

import time

import pytest

from wharf.llm import warc


@pytest.mark.parametrize(
    ("page", "text", "links"),
    [
        ("", "", []),
        ("1 < 2 > 0 &lt;b&gt;", "1 < 2 > 0 <b>", []),
        ("a<!-- b > <p>c --> d<STYLE>p > a {}</style >e", "a d e", []),
        ("<svg><path/></svg><pre>x</pre><p-x>y", "x\ny", []),
        ("never <!-- closed, but <b>read", "never read", []),
        ("<script>one</script><script>two", "two", []),
        ("<a class=x HREF = '/a?b&amp;c'>x</a> <abbr href=/no>y</abbr><a href=/a?b&amp;c>z", "x yz", ["/a?b&c"]),
        ("<!-- <a href=/hidden> --><a name=top>t", "t", []),
        ("&#" + "9" * 6000 + "; &#" + "0" * 6000 + "65;", "� A", []),
    ],
)
def test_text_and_links(page, text, links):
    assert warc.read_page(page) == (text, links)


@pytest.mark.parametrize("piece", ["<!--", "<script>", "<a ", "<a href", "</script ", "<", "<p", "<svg><!--", "&#0", " \n "])
@pytest.mark.parametrize("end", ["", ">"])
def test_long_pages_take_linear_time(piece, end):
    start = time.process_time()
    warc.read_page(piece * (3_000_000 // len(piece)) + end)
    assert time.process_time() - start < 10


def test_repeated_rows_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>x")] * 2 + [(None, None, "")], "page_id long, url string, html string")
    responses = warc.page_responses(pages, crawled="2026-03-01T00:00:00Z")
    rows = warc.derivatives(responses).collect()
    assert len(rows) == 6 and len(set(rows)) == 4
    assert warc.derivatives(responses.limit(0)).count() == 0


def test_every_page_of_a_crawl_gets_both_records(spark, data_root):
    folder = f"{data_root}/odd"
    found = warc.page_derivatives(spark, folder).groupBy("record_type").count().collect()
    pages = spark.read.parquet(f"{folder}/pages.parquet").count()
    assert {r.record_type: r["count"] for r in found} == {"metadata": pages, "conversion": pages}
