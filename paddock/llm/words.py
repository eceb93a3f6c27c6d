"""Words of a text, as every text operator of this package counts them."""

from __future__ import annotations

import re

#: A word is a run of characters other than space, tab, \n, \v, \f and \r.
WORD = re.compile(r"[^\x20\x09-\x0D]+")

def lower_bytes(text: str) -> bytes:
    """The text in UTF-8 with A-Z lower-cased and nothing else, so that every engine agrees on the result."""
    return text.encode("utf-8", "surrogatepass").lower()


def held_out(doc_id, remainder: int):
    """True for rows whose crc32 of the id as text leaves ``remainder`` modulo 5; NULL ids count as the text ''."""
    from pyspark.sql import functions as F

    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == remainder
