"""Column expressions for file names, dates, fingerprints and HTML extraction.

All helpers return :class:`pyspark.sql.Column` objects built from Spark's
built-in functions, so they run inside the JVM and stay in whole-stage code
generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landed result-page file name: {yyMMdd}_real_estate_data_{city}_{radius}_km_part_{n}.html
PAGE_FILE_NAME = r"^([0-9]{6})_real_estate_data_(.+)_([0-9]+)_km_part_([0-9]+)\.html$"
# Landed detail document name: {id}_{yyMMdd}_{city}_{radius}km.gz
DETAIL_FILE_NAME = r"^([0-9]+)_([0-9]{6})_([^_]+)_([0-9]+)km\.gz$"

# HTML cleaning: comments, and script or style elements with their content, in one
# left-to-right pass so that a comment inside a script (or the reverse) is handled once.
HTML_NOISE = r"(?is)<!--.*?-->|<(script|style)(?:\s[^>]*)?>.*?</\1\s*>"
# The href value of an anchor start tag: double-quoted, single-quoted or bare. Other attributes are taken
# whole, so that an href or a '>' inside their quotes doesn't count; a value that is cut off has no end quote
# and doesn't count either.
ANCHOR_HREF = (r"""(?is)<a(?=\s)(?:\s*(?!href\s*=)[^\s=>"']+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*))?(?:(?=\s)|(?<=["'])))*+"""
               r"""\s*href\s*=\s*("[^"]*"|'[^']*'|[^\s"'>][^\s>]*)""")
# The content of an h3 element, up to the next closing tag.
H3_CONTENT = r"(?is)<h3(?:\s[^>]*)?>(.*?)</h3>"
# Any markup tag, removed from heading text.
MARKUP_TAG = r"<[^>]*>"
# A price: the first currency followed by optional spaces and a number with group separators.
PRICE_AFTER_CURRENCY = "(?:CHF|EUR)[\\s\\x{a0}]*([0-9][0-9,'’\\x{a0}]*)"
# The mis-encoded end marker of a price heading: '.' then U+00E2 U+0080 U+0094.
LEGACY_END_MARKER = ".â\u0080\u0094"

DETAIL_LINK_PREFIX = "/en/d"
PAGINATION_NUMBER = r"pn=([0-9]+)"


def file_name(path: Column | str) -> Column:
    """The text of a path after its last '/'."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def yymmdd_to_date(text: Column) -> Column:
    """Read a six-digit yyMMdd field as a date in the years 2000-2099; NULL when invalid."""
    return F.try_to_date(F.concat(F.lit("20"), text), "yyyyMMdd")


def date_stamp(d: Column) -> Column:
    """A date as the six-character yyMMdd text used in file names and documents."""
    return F.date_format(d, "yyMMdd")


def plain_integer_text(c: Column) -> Column:
    """An integral column printed as a plain integer (no decimal point, no exponent)."""
    return c.cast("bigint").cast("string")


def fingerprint(listing_id: Column, price_text: Column) -> Column:
    """'<id>-<price>'; NULL when either side is NULL (concat, not concat_ws)."""
    return F.concat(listing_id, F.lit("-"), price_text)


def page_file_name(search_date: Column, city: Column, radius: Column, page_no: Column) -> Column:
    """The landed page file name for a search date, city, radius and page number."""
    return F.format_string("%s_real_estate_data_%s_%s_km_part_%d.html",
                           date_stamp(search_date), city, radius, page_no)


def detail_file_name(listing_id: Column, search_date: Column, city: Column, radius: Column) -> Column:
    """The raw-zone document name for a listing id, search date, city and radius."""
    return F.format_string("%s_%s_%s_%skm.gz", listing_id, date_stamp(search_date), city, radius)


def clean_html(html: Column) -> Column:
    """Remove comments, scripts and styles, then decode &nbsp; and &amp; (in that order)."""
    stripped = F.regexp_replace(html, HTML_NOISE, "")
    return F.replace(F.replace(stripped, F.lit("&nbsp;"), F.lit("\u00a0")), F.lit("&amp;"), F.lit("&"))


def _unquote(v: Column) -> Column:
    quoted = v.startswith('"') | v.startswith("'")
    return F.when(quoted, v.substr(F.lit(2), F.length(v) - 2)).otherwise(v)


def anchor_hrefs(cleaned_html: Column) -> Column:
    """Array of href values of the anchors of cleaned HTML, in document order."""
    return F.transform(F.regexp_extract_all(cleaned_html, F.lit(ANCHOR_HREF), 1), _unquote)


def listing_ids_from_links(hrefs: Column, prefix: str = DETAIL_LINK_PREFIX) -> Column:
    """Ids of detail links: links starting with ``prefix``; the id is the first digit run."""
    kept = F.filter(hrefs, lambda h: h.startswith(prefix) & h.rlike("[0-9]"))
    return F.transform(kept, lambda h: F.regexp_extract(h, "[0-9]+", 0))


def price_headings(cleaned_html: Column) -> Column:
    """Array of h3 texts (tags removed) that mention CHF or EUR, in document order."""
    texts = F.transform(F.regexp_extract_all(cleaned_html, F.lit(H3_CONTENT), 1),
                        lambda h: F.regexp_replace(h, MARKUP_TAG, ""))
    return F.filter(texts, lambda t: t.contains("CHF") | t.contains("EUR"))


def heading_price(heading: Column) -> Column:
    """Digits of the number after the first currency that is followed by a number; '' if none."""
    return F.regexp_replace(F.regexp_extract(heading, PRICE_AFTER_CURRENCY, 1), "[^0-9]", "")


def heading_price_legacy(heading: Column) -> Column:
    """The original slicing rule: from 'CHF'+4 (or 3) to the mis-encoded end marker, or to
    the last character exclusive; digits only, '' when the slice is empty."""
    start = F.when(F.instr(heading, "CHF") > 0, F.instr(heading, "CHF") - 1 + 4).otherwise(F.lit(3))
    marker = F.instr(heading, LEGACY_END_MARKER)
    end = F.when(marker > 0, marker - 1).otherwise(F.length(heading) - 1)
    sliced = F.when(end > start, F.substring(heading, start + 1, end - start)).otherwise(F.lit(""))
    return F.regexp_replace(sliced, "[^0-9]", "")


def collapse_spaces(c: Column) -> Column:
    """Trim and collapse inner runs of white space to one space, case kept."""
    return F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " ")
