"""Text expressions: visible page text, word splitting and article parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tags that sit inside a word without breaking it; every other tag separates words.
INLINE_TAGS = ("a", "b", "i", "em", "strong", "span", "small", "u")

# Named entities decoded in page text (&amp; is decoded last, separately).
NAMED_ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&copy;", "©"), ("&middot;", "·"))


def _decode_numeric_references(t: Column) -> Column:
    """``t``, lower-cased, with ``&#33;`` and ``&#x21;`` replaced by the character that they
    number.  Numbers of no character give U+FFFD."""

    def decoded(piece: Column) -> Column:
        code = F.substring_index(piece, ";", 1)
        digits = F.regexp_replace(code, "^x?0*", "")
        number = F.when(F.length(digits) > 7, 0).when(code.startswith("x"), F.conv(digits, 16, 10).cast("int")).otherwise(
            digits.try_cast("int"))
        valid = number.between(1, 0xD7FF) | number.between(0xE000, 0x10FFFF)
        char = F.decode(F.unhex(F.lpad(F.hex(F.when(valid, number).otherwise(0xFFFD)), 8, "0")), "UTF-32")
        return F.concat(char, F.substring(piece, F.length(code) + 2, F.length(piece)))

    pieces = F.split(t, r"&#(?=(?:x[0-9a-f]+|[0-9]+);)")
    return F.concat(F.get(pieces, F.lit(0)), F.array_join(
        F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), decoded), ""))


def visible_text(html: Column | str) -> Column:
    """Lower-cased visible text of an HTML document.

    Steps, in order: lower-case; drop script and style elements and comments with their
    content; drop inline tags without a gap and turn every other tag into a space; decode
    entities with ``&amp;`` last; collapse runs of spaces, tabs and newlines; trim.
    NULL html gives NULL and empty html gives ''.
    """
    t = F.lower(F.col(html) if isinstance(html, str) else html)
    t = F.regexp_replace(t, r"(?s)<script\b[^>]*>.*?</script\s*>", " ")
    t = F.regexp_replace(t, r"(?s)<style\b[^>]*>.*?</style\s*>", " ")
    t = F.regexp_replace(t, r"(?s)<!--.*?-->", "")
    inline = "|".join(INLINE_TAGS)
    t = F.regexp_replace(t, rf"</?(?:{inline})(?:\s[^>]*)?/?>", "")
    t = F.regexp_replace(t, r"<[^>]*>", " ")
    for entity, char in NAMED_ENTITIES:
        t = F.replace(t, F.lit(entity), F.lit(char))
    t = F.when(F.instr(t, "&#") > 0, _decode_numeric_references(t)).otherwise(t)
    t = F.replace(t, F.lit("&amp;"), F.lit("&"))
    t = F.regexp_replace(t, r"[ \t\n]+", " ")
    return F.trim(t)


def space_tokens(text: Column | str) -> Column:
    """Pieces of ``text`` split on the space character only, empty pieces kept."""
    return F.split(F.col(text) if isinstance(text, str) else text, " ", -1)


def words(text: Column | str) -> Column:
    """Non-empty space-separated pieces of ``text``; punctuation stays attached."""
    return F.array_remove(space_tokens(text), "")
