"""Text expressions: Unicode trimming, HTML escaping and percent-encoding."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space a browser form's trim removes: tab, line feed, vertical tab,
# form feed, carriage return, space, every Unicode separator (no-break
# space, line and paragraph separators), next-line and the byte-order mark.
# The same class is valid in Java and RE2 regular expressions.
WHITE_SPACE_CLASS = r"[\t\n\x{000B}\f\r \p{Z}\x{0085}\x{FEFF}]"
TRIM_PATTERN = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+\z"

# Characters a booking form escapes before storing text, in the order they
# are replaced ('&' first so later entities are not escaped twice).
FORM_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"),
                ('"', "&quot;"), ("'", "&#x27;"), ("/", "&#x2F;"),
                ("\\", "&#x5C;"), ("`", "&#96;")]

# Characters the e-mail template escapes when printing stored text.
MAIL_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"),
                ('"', "&#34;"), ("'", "&#39;")]

# Characters encodeURIComponent leaves as they are, besides ASCII letters
# and digits.
URI_COMPONENT_SAFE = "-_.!~*'()"


def unicode_trim(c: Column) -> Column:
    """Strip Unicode white space at both ends; null stays null."""
    return F.regexp_replace(c, TRIM_PATTERN, "")


# White space between words: ASCII spacing and separator controls, next-line
# and every Unicode separator (no byte-order mark, which is not a space).
INNER_SPACE_CLASS = r"[\t\n\x{000B}\f\r\x{001C}-\x{001F} \p{Z}\x{0085}]"


def collapse_white_space(c: Column) -> Column:
    """Strip white space at both ends and turn each inner run into one space."""
    stripped = F.regexp_replace(c, rf"^{INNER_SPACE_CLASS}+|{INNER_SPACE_CLASS}+\z", "")
    return F.regexp_replace(stripped, rf"{INNER_SPACE_CLASS}+", " ")


def _replace_all(c: Column, pairs) -> Column:
    for old, new in pairs:
        c = F.replace(c, F.lit(old), F.lit(new))
    return c


def form_escape(c: Column) -> Column:
    """Escape text the way the booking form stores it."""
    return _replace_all(c, FORM_ESCAPES)


def mail_escape(c: Column) -> Column:
    """Escape text for the reminder e-mail body; null prints as empty."""
    return _replace_all(F.coalesce(c, F.lit("")), MAIL_ESCAPES)


def is_blank(c: Column) -> Column:
    """True for null or the empty string (white space is not blank)."""
    return c.isNull() | (c == F.lit(""))


def person_of(phone: Column) -> Column:
    """The ASCII digits of a phone without leading zeros; null when nothing is left."""
    return F.nullif(F.regexp_replace(phone, "^[^1-9]+|[^0-9]", ""), F.lit(""))


def percent_encode(text: str) -> str:
    """encodeURIComponent of a literal parameter: UTF-8 bytes as %XX."""
    return quote(text, safe=URI_COMPONENT_SAFE)
