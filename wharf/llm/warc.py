"""WARC derivatives: metadata and plain-text records for archived responses.

Each response gets a ``metadata`` record that describes it (source headers,
digests, sizes, links) and a ``conversion`` record with its text.  Both refer to
the response by its record id and carry its address, date and payload digest,
so a derivative can always be traced to what was archived.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.jobs.common import read_table

#: Ids of derived records are made from the response's id and the record type.
NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")
#: A tag, or the beginning of a comment.
MARKUP = re.compile(r"<(/?)(!--|[a-zA-Z][a-zA-Z0-9-]*|[!?])[^>]*>")
#: What ends a comment and the elements whose content is not text.
ENDS = {"!--": re.compile("-->")} | {
    name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "template", "noscript", "svg")
}
#: Elements that end a line.
BLOCKS = frozenset(
    "p div br hr li ul ol dl dt dd h1 h2 h3 h4 h5 h6 table tr section article header footer nav main aside pre"
    " blockquote title form".split()
)
HREF = re.compile(r"""\shref\s*=\s*["']?([^"'\s>]+)""", re.I)
NUMBERED = re.compile("&#0*([0-9]+)")
SPACE = re.compile(r"[^\S\n]+")
LINES = re.compile(r" ?\n[ \n]*")
RECORD = "record_type string, record_id string, content_type string, block string, block_digest string, payload_digest string"


def unescape(text: str) -> str:
    """``text`` with its character references resolved, however many digits they have."""
    return html.unescape(NUMBERED.sub(lambda found: f"&#{found[1][:9]}", text))


def read_page(page: str) -> tuple[str, list[str]]:
    """The visible text of an HTML page, one block element a line, and the targets of its links.

    The page is read once from start to end.  A comment or hidden element that
    is never closed loses only its opening tag; the text after it stays.
    """
    kept, links, at = [], [], 0
    last, unclosed = page.rfind(">") + 1, set()  # no tag ends after ``last``
    while tag := MARKUP.search(page, at, last):
        kept.append(page[at : tag.start()])
        at, name = tag.end(), tag[2].lower()
        if name in BLOCKS:
            kept.append("\n")
        elif name == "a" and not tag[1]:
            links += HREF.findall(tag[0])[:1]
        elif name in ENDS and not tag[1] and name not in unclosed:
            if end := ENDS[name].search(page, tag.end(2)):
                kept.append(" ")
                at = end.end()
            else:
                unclosed.add(name)
    kept.append(page[at:])
    text = LINES.sub("\n", SPACE.sub(" ", unescape("".join(kept)))).strip()
    return text, [unescape(link) for link in dict.fromkeys(links)]


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def derived_id(response_id: str, kind: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(NAMESPACE, f'{response_id} {kind}')}>"


def _derive(response_id: str, headers: dict[str, str] | None, payload: str) -> list[tuple]:
    data, (text, links) = payload.encode(), read_page(payload)
    source = digest(data)
    conversion = derived_id(response_id, "conversion")
    fields = {
        "conversion": conversion,
        "payload-digest": source,
        "payload-length": len(data),
        "text-length": len(text.encode()),
        **{f"source-{name.lower()}": " ".join(str(value).split()) for name, value in sorted((headers or {}).items())},
    }
    lines = [f"{name}: {value}" for name, value in fields.items()]
    lines += [f"outlink: {link}" for link in links]
    described = "\r\n".join(lines) + "\r\n"
    return [
        ("metadata", derived_id(response_id, "metadata"), "application/warc-fields", described, digest(described.encode()), source),
        ("conversion", conversion, "text/plain; charset=UTF-8", text, digest(text.encode()), source),
    ]


def derivatives(responses: DataFrame) -> DataFrame:
    """Two records per response, in the columns of a WARC header plus ``block``.

    ``responses`` has ``record_id``, ``target_uri``, ``warc_date``, ``headers``
    (map of the source's HTTP headers) and ``payload`` (text of the page).  A
    NULL payload counts as an empty one and gives an empty text; NULL addresses,
    dates and headers stay out of the records.  Other columns of ``responses``
    are left out; repeated responses give repeated records with the same ids.
    """

    @F.pandas_udf(f"array<struct<{RECORD.replace(' string', ':string')}>>")
    def derive(ids: pd.Series, headers: pd.Series, payloads: pd.Series) -> pd.Series:
        keys = RECORD.replace(" string", "").split(", ")
        rows = zip(ids, headers, payloads, strict=True)
        return pd.Series([[dict(zip(keys, r, strict=True)) for r in _derive(i, h, p)] for i, h, p in rows])

    records = F.explode(derive("record_id", "headers", F.coalesce("payload", F.lit("")))).alias("record")
    linked = responses.select(F.col("record_id").alias("refers_to"), "target_uri", "warc_date", records)
    return linked.select(
        "record.record_type",
        "record.record_id",
        "refers_to",
        "target_uri",
        "warc_date",
        "record.content_type",
        "record.block",
        "record.block_digest",
        "record.payload_digest",
    )


def record_text() -> Column:
    """A derived record as it stands in a WARC file, without the two line breaks that end it."""
    fields = {
        "WARC-Type": F.col("record_type"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Refers-To": F.col("refers_to"),
        "WARC-Target-URI": F.col("target_uri"),
        "WARC-Date": F.col("warc_date"),
        "WARC-Block-Digest": F.col("block_digest"),
        "Content-Type": F.col("content_type"),
        "Content-Length": F.octet_length("block"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in fields.items()]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"), F.col("block"))


def write_warc(records: DataFrame, path: str) -> None:
    """Writes derived records as compressed WARC files, one per task."""
    lines = records.select(record_text().alias("value")).write.option("lineSep", "\r\n\r\n")
    lines.option("compression", "gzip").text(path)


def page_responses(pages: DataFrame, *, crawled: str) -> DataFrame:
    """Response records for a crawl table of ``page_id``, ``url`` and ``html``, fetched at ``crawled``.

    Record ids are derived from page ids, so a second run names the same page alike.
    """
    name = F.sha1(F.concat(F.lit("page "), F.coalesce(F.col("page_id").cast("string"), F.lit(""))))
    parts = [F.substring(name, start, length) for start, length in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    urn = F.concat(F.lit("<urn:uuid:"), parts[0], F.lit("-"), parts[1], F.lit("-5"), parts[2], F.lit("-a"), parts[3], F.lit("-"), parts[4], F.lit(">"))
    return pages.select(
        urn.alias("record_id"),
        F.col("url").alias("target_uri"),
        F.lit(crawled).alias("warc_date"),
        F.create_map(F.lit("Content-Type"), F.lit("text/html; charset=UTF-8")).alias("headers"),
        F.col("html").alias("payload"),
    )


def page_derivatives(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata and plain text of every crawled page, linked to the page's response record."""
    return derivatives(page_responses(read_table(spark, folder, "pages"), crawled="2026-03-01T00:00:00Z"))
