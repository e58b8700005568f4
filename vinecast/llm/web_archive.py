"""Plain-text and metadata records derived from archived web responses.

Each response gives two further WARC records that refer to it: a conversion with
the page's visible text, and metadata with its title, links, HTTP headers and
digest.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from html import unescape

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinecast.llm.texts import with_text_columns

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|title)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAK = re.compile(r"</?(?:p|div|br|hr|li|ul|ol|dl|dt|dd|h[1-6]|tr|table|pre|form|nav|main|header|footer|section|article|aside|"
                    r"blockquote|figure|figcaption)\b[^<>]*>", re.I)
#: No tag reaches past the next one, so a page of unclosed tags is read once.
_TAG = re.compile(r"</?[a-z!?][^<>]*>", re.I)
_TITLE, _TITLE_END = re.compile(r"<title\b[^<>]*>", re.I), re.compile(r"</title", re.I)
_LINK = re.compile(r"""<a\s[^<>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)


def visible_text(html: str) -> str:
    """The text a reader sees, one line per block, without markup, scripts or styles."""
    text = unescape(_TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub("", " ".join(html.split())))))
    return "\n".join(line for line in (" ".join(x.split()) for x in text.split("\n")) if line)


def page_title(html: str) -> str:
    """The text of the page's first title, empty if it is not closed."""
    start = _TITLE.search(html)
    end = start and _TITLE_END.search(html, start.end())
    return " ".join(unescape(html[start.end():end.start()]).split()) if end else ""


def page_links(html: str) -> list[str]:
    """Targets of the page's links as written, in order."""
    return [" ".join(unescape(a or b or c).split()) for a, b, c in _LINK.findall(html)]


def _record_id(source: Column, kind: str) -> Column:
    """An identifier that depends on the source record and the kind alone, so that reruns agree."""
    digits = F.sha2(F.concat(source, F.lit(f" {kind}")), 256)
    return F.concat(F.lit("<urn:uuid:"), *(p for i, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))
                                           for p in ([F.lit("-")] if i > 1 else []) + [F.substring(digits, i, n)]), F.lit(">"))


def derive_records(responses: DataFrame) -> DataFrame:
    """A ``conversion`` and a ``metadata`` record for each response.

    Takes ``record_id``, ``target_uri``, ``date`` (as in WARC headers),
    ``http_headers`` (the status line and header lines), ``payload_digest`` and
    ``payload`` (HTML). Returns the new record's ``record_id``, ``refers_to`` (the
    response), ``record_type``, ``target_uri``, ``digest``, ``content_length`` in
    bytes, ``headers`` and ``content``; headers, an empty line and the content form
    the record as WARC files hold it. Null fields are left out, a null payload has
    no text, links or title, and repeated responses give repeated records.
    """
    def start() -> Callable:
        def parse(pages: list[bytes | None]) -> list:
            html = [(p or b"").decode() for p in pages]
            return [[visible_text(h) for h in html], [page_title(h) for h in html], [page_links(h) for h in html]]
        return parse

    fields = ["record_id", "target_uri", "date", "http_headers", "payload_digest"]
    parsed = with_text_columns(responses, "payload", "text string, title string, links array<string>", start, fields)
    end = F.lit("\r\n")

    def lines(name: str, values: Column) -> Column:
        return F.transform(values, lambda v: F.concat(F.lit(f"{name}: "), v))

    def given(name: str, value: Column) -> Column:
        return F.when(value.isNotNull() & (value != ""), F.array(F.concat(F.lit(f"{name}: "), value))).otherwise(F.array().cast("array<string>"))

    http = F.filter(F.split(F.coalesce("http_headers", F.lit("")), r"\r?\n"), lambda x: x != "")
    about = F.flatten(F.array(given("title", F.col("title")), given("source-digest", F.col("payload_digest")),
                              lines("http-header", http), lines("outlink", F.col("links"))))
    kinds = F.array(
        F.struct(F.lit("conversion").alias("record_type"), F.lit("text/plain; charset=utf-8").alias("mime"), F.col("text").alias("content")),
        F.struct(F.lit("metadata").alias("record_type"), F.lit("application/warc-fields").alias("mime"),
                 F.concat(F.array_join(about, "\r\n"), end).alias("content")))
    source = F.coalesce("record_id", F.concat_ws(" ", "target_uri", "date", "payload_digest"))
    records = parsed.select(*fields, F.inline(kinds)).withColumn("refers_to", F.col("record_id")).withColumn(
        "record_id", F.when(F.col("record_type") == "metadata", _record_id(source, "metadata")).otherwise(_record_id(source, "conversion")))
    records = records.withColumn("digest", F.concat(F.lit("sha256:"), F.sha2("content", 256))).withColumn(
        "content_length", F.octet_length("content").cast("long"))
    headers = F.flatten(F.array(
        F.array(F.lit("WARC/1.1")), given("WARC-Type", F.col("record_type")), given("WARC-Record-ID", F.col("record_id")),
        given("WARC-Refers-To", F.col("refers_to")), given("WARC-Target-URI", F.col("target_uri")), given("WARC-Date", F.col("date")),
        given("WARC-Block-Digest", F.col("digest")), given("Content-Type", F.col("mime")), given("Content-Length", F.col("content_length").cast("string"))))
    return records.select("record_id", "refers_to", "record_type", "target_uri", "digest", "content_length",
                          F.concat(F.array_join(headers, "\r\n"), end).alias("headers"), "content")
