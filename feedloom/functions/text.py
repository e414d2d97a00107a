"""Column expressions for ids, tags, titles and article text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as Python's str.strip() without arguments sees it in
# bytes: space, tab, LF, VT, FF, CR.
_ASCII_WS = r"[ \t\n\x0B\f\r]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c) -> Column:
    """Strict integer parse: optional surrounding ASCII white space, optional
    sign, ASCII digits only, within BIGINT. NULL when the text does not parse."""
    core = F.regexp_extract(_col(c), rf"^{_ASCII_WS}*([+-]?[0-9]+){_ASCII_WS}*$", 1)
    return F.when(core != "", core.try_cast("bigint"))


def drop_last_char(c) -> Column:
    """The text without its last character; '' for a one-character text."""
    c = _col(c)
    return c.substr(F.lit(1), F.length(c) - 1)


def parse_item_key(c) -> Column:
    """Article reference of the relational store: drop the last character,
    then parse strictly as an integer."""
    return parse_int(drop_last_char(c))


def strip_unicode_ws(c) -> Column:
    """Remove surrounding Unicode white space."""
    return F.regexp_replace(_col(c), r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def title_from_path(path) -> Column:
    """File name (after the last '/') up to its first '.'; '' when the name
    starts with '.'; the whole name when it has no '.'."""
    name = F.substring_index(_col(path), "/", -1)
    return F.substring_index(name, ".", 1)


def folder_of(path) -> Column:
    """Name of the folder just above a file."""
    return F.substring_index(F.substring_index(_col(path), "/", -2), "/", 1)


def flatten_lines(text) -> Column:
    """Split at LF, strip ASCII white space from both ends of each line and
    join with nothing. Non-ASCII spaces (U+3000 ...) and a CR inside a line
    stay."""
    return F.regexp_replace(_col(text), rf"\A{_ASCII_WS}+|{_ASCII_WS}*\n{_ASCII_WS}*|{_ASCII_WS}+\z", "")


def format_tags(tags) -> Column:
    """Join a tag array with ',' dropping NULL elements; '' elements stay;
    an empty array gives '' and a NULL array NULL."""
    return F.array_join(_col(tags), ",")
