"""Text expressions: missing-value tokens and Unicode-aware trimming."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's str.isspace() accepts: ASCII controls
# tab to carriage return, the four information separators, space, next line,
# no-break space, ogham space mark, the en quad to hair space block, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def unicode_trim(col: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; inner text is unchanged.

    Spark's ``trim`` removes only the space character, so the set is explicit.
    """
    c = F.col(col) if isinstance(col, str) else col
    # Most values carry no edge whitespace: test the two end characters first
    # and run the set-based trim only when one of them is whitespace.
    ends = list(UNICODE_WHITESPACE)
    edge = F.left(c, F.lit(1)).isin(ends) | F.right(c, F.lit(1)).isin(ends)
    return F.when(edge, F.btrim(c, F.lit(UNICODE_WHITESPACE))).otherwise(c)


def null_if_token(col: Column | str, tokens: Iterable[str]) -> Column:
    """NULL when the whole value equals one of ``tokens`` exactly, else the value."""
    c = F.col(col) if isinstance(col, str) else col
    tokens = list(tokens)
    if not tokens:
        return c
    return F.when(~c.isin(tokens), c)
