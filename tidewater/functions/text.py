"""Text expressions: word tokens, UTF-8 repair and delimited record cutting."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(line: Column) -> Column:
    """Tokens of a line split on single spaces, as Java's ``split(" ")`` gives them.

    Trailing spaces are dropped first, so they give no empty tokens; a line of
    spaces gives no token and an empty line one empty token. Leading and
    doubled spaces give empty tokens, and tabs are part of tokens.
    """
    trimmed = F.rtrim(line)
    return (
        F.when(line.isNull(), F.lit(None).cast("array<string>"))
        .when((trimmed == "") & (line != ""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def utf8_text(b: Column) -> Column:
    """Decode UTF-8 bytes; each maximal ill-formed subpart becomes U+FFFD."""
    return F.call_function("make_valid_utf8", b.cast("string"))


def _literal_pattern(text: str) -> str:
    """A Java regex matching ``text`` literally."""
    if "\\E" in text:
        return re.escape(text)
    return "\\Q" + text + "\\E"


def split_records(payload: Column, delimiter: str) -> Column:
    """Records of a payload cut at every occurrence of ``delimiter``.

    Empty records between delimiters are kept; the piece after the last
    delimiter is a record only if it is non-empty. With a line-feed delimiter,
    one CR ending a record is removed, for the unterminated tail too.
    """
    if not delimiter:
        raise ValueError("delimiter must be non-empty")
    pieces = F.split(payload, _literal_pattern(delimiter), -1)
    n = F.size(pieces)
    kept = F.when(F.element_at(pieces, -1) == "", F.slice(pieces, 1, n - 1)).otherwise(pieces)
    if delimiter == "\n":
        kept = F.transform(
            kept,
            lambda r: F.when(r.endswith("\r"), r.substr(F.lit(1), F.length(r) - 1)).otherwise(r),
        )
    return kept
