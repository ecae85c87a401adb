"""Text column expressions: line splitting and white-space tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line boundaries: CR LF as one break, then LF, CR, VT, FF, the file, group and
# record separators (U+001C-U+001E), NEL (U+0085), and the Unicode line and
# paragraph separators (U+2028, U+2029).
LINE_BREAK = "\\r\\n|[\\n\\r\\u000b\\u000c\\u001c\\u001d\\u001e\\u0085\\u2028\\u2029]"

# White space: ASCII tab to carriage return, U+001C-U+001F, space, NEL, no-break
# space, ogham space, U+2000-U+200A, the line and paragraph separators, the narrow
# no-break space, the medium mathematical space and the ideographic space.
WHITE_SPACE = ("[\\t\\n\\u000b\\u000c\\r\\u001c-\\u001f \\u0085\\u00a0\\u1680\\u2000-\\u200a"
               "\\u2028\\u2029\\u202f\\u205f\\u3000]+")


def split_lines(text) -> Column:
    """Lines of a text: a final line break adds no empty line, and empty text gives
    no lines; NULL text gives NULL."""
    t = F.col(text) if isinstance(text, str) else text
    parts = F.split(t, LINE_BREAK, -1)
    n = F.size(parts)
    return F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, n - 1)).otherwise(parts)


def contains_any(c: Column, markers: list[str]) -> Column:
    """True when the value holds any marker as a case-sensitive substring."""
    cond = F.lit(False)
    for m in markers:
        cond = cond | c.contains(m)
    return cond


def tokens(text) -> Column:
    """White-space separated tokens of a text, empty tokens dropped."""
    t = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(t, WHITE_SPACE, -1), lambda x: x != "")
