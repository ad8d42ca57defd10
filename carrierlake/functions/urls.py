"""HTML anchors and URL resolution as native column expressions.

Portal pages are parsed with regular expressions rather than a DOM: comments,
scripts and styles are removed in one left-to-right pass, then every ``<a ...>``
start tag is scanned for its attributes (double-quoted, single-quoted or bare
values). Links are resolved against the page URL following RFC 3986, with the
dot-segment removal written as an ``aggregate`` over the path segments.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comments, script and style elements, whichever starts first; an unclosed one
# runs to the end of the page.
HIDDEN_PATTERN = (r"(?is)<!--.*?(?:-->|$)"
                  r"|<script\b.*?(?:</script\s*>|$)"
                  r"|<style\b.*?(?:</style\s*>|$)")
# An 'a' start tag; quoted attribute values may contain '>'. Its parts never give back
# characters, so a stray '<a ' before long text costs one pass and no stack.
ANCHOR_PATTERN = (r"""(?i)<a(?=[\s/>])(?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+"""
                  r"""|["'])*+>""")
# One attribute: name, then an optional double-quoted, single-quoted or bare value.
ATTRIBUTE_PATTERN = r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*)))?"""
# Scheme, authority, path and the rest (query and fragment) of a URL reference.
URL_PARTS_PATTERN = r"^([A-Za-z][A-Za-z0-9+.\-]*:)?(//[^/?#]*)?([^?#]*)(.*)$"


def decode_entities(col: Column) -> Column:
    """Decode the five XML entities; '&amp;' last so it is decoded only once."""
    out = col
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'")):
        out = F.replace(out, F.lit(entity), F.lit(char))
    return F.replace(out, F.lit("&amp;"), F.lit("&"))


def anchor_hrefs(html: Column | str) -> Column:
    """array<string>: the href of every anchor that has one, in document order."""
    h = F.col(html) if isinstance(html, str) else html
    visible = F.regexp_replace(h, HIDDEN_PATTERN, "")
    tags = F.regexp_extract_all(visible, F.lit(ANCHOR_PATTERN), 0)

    def href_of(tag: Column) -> Column:
        inner = F.regexp_replace(tag, r"^<[aA]|>$", "")
        names = F.regexp_extract_all(inner, F.lit(ATTRIBUTE_PATTERN), 1)
        idx = F.array_position(F.transform(names, lambda n: F.lower(n)), "href")
        value = F.concat(
            *[F.element_at(F.regexp_extract_all(inner, F.lit(ATTRIBUTE_PATTERN), g),
                           F.when(idx > 0, idx).otherwise(F.lit(1)).cast("int"))
              for g in (2, 3, 4)])
        return F.when(idx > 0, decode_entities(value))

    return F.filter(F.transform(tags, href_of), lambda v: v.isNotNull())


def _remove_dot_segments(path: Column) -> Column:
    segments = F.split(path, "/", -1)
    stack = F.aggregate(
        segments, F.array().cast("array<string>"),
        lambda acc, s: (F.when(s == ".", acc)
                        .when(s == "..", F.when(F.size(acc) > 1, F.slice(acc, 1, F.size(acc) - 1))
                              .otherwise(acc))
                        .otherwise(F.concat(acc, F.array(s)))))
    last = F.element_at(segments, -1)
    stack = F.when(last.isin(".", ".."), F.concat(stack, F.array(F.lit("")))).otherwise(stack)
    return F.array_join(stack, "/")


def resolve_url(base: Column | str, ref: Column | str) -> Column:
    """Resolve ``ref`` against the absolute URL ``base`` (RFC 3986, section 5.2)."""
    b = F.col(base) if isinstance(base, str) else base
    r = F.col(ref) if isinstance(ref, str) else ref

    def part(col: Column, group: int) -> Column:
        return F.regexp_extract(col, URL_PARTS_PATTERN, group)

    b_scheme, b_auth, b_path, b_rest = (part(b, g) for g in (1, 2, 3, 4))
    b_query = F.regexp_extract(b_rest, r"^(\?[^#]*)?", 1)
    r_scheme, r_auth, r_path, r_rest = (part(r, g) for g in (1, 2, 3, 4))
    b_dir = F.when((b_auth != "") & (b_path == ""), F.lit("/")).otherwise(
        F.regexp_extract(b_path, r"^(.*/)?", 1))
    merged = F.concat(b_dir, r_path)
    path = (F.when(r_scheme != "", r_path)
            .when(r_auth != "", r_path)
            .when(r_path.startswith("/"), r_path)
            .when(r_path == "", b_path)
            .otherwise(merged))
    scheme = F.when(r_scheme != "", r_scheme).otherwise(b_scheme)
    auth = F.when((r_scheme != "") | (r_auth != ""), r_auth).otherwise(b_auth)
    rest = F.when((r_scheme == "") & (r_auth == "") & (r_path == "") & ~r_rest.startswith("?"),
                  F.concat(b_query, r_rest)).otherwise(r_rest)
    return F.concat(scheme, auth, _remove_dot_segments(path), rest)


def url_file_name(url: Column | str) -> Column:
    """Text after the last '/' of a URL, query and fragment included."""
    u = F.col(url) if isinstance(url, str) else url
    return F.substring_index(u, "/", -1)


def page_key(url: Column | str, drop_fragment: bool = False) -> Column:
    """URL used to compare pages: one trailing '/' removed (and the fragment)."""
    u = F.col(url) if isinstance(url, str) else url
    if drop_fragment:
        u = F.regexp_replace(u, r"#.*$", "")
    return F.regexp_replace(u, r"/$", "")
