"""Text expressions: card masking, storage keys, redaction and sentiment words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A card number is exposed by a run of this many consecutive ASCII digits.
CARD_DIGITS = 12
CARD_MASK = "*" * CARD_DIGITS

# Sentiment word lists: a feedback token counts only when it equals one of these.
GOOD_WORDS = ("happy", "good", "helpful")
BAD_WORDS = ("angry", "sad", "bad")

# Feedback is split at runs of ASCII whitespace only (space, tab, newline,
# carriage return, vertical tab, form feed); no-break spaces do not split.
ASCII_BLANKS = "[ \\t\\n\\r\\x0B\\f]+"


def mask_card(card: Column | str, digits: int = CARD_DIGITS) -> Column:
    """Replace the first run of ``digits`` consecutive ASCII digits with stars.

    The run may start anywhere and later digits stay.  Separators break a
    run, so ``1234-5678-9012-3456`` is left as it is; null stays null.
    """
    c = F.col(card) if isinstance(card, str) else card
    return F.regexp_replace(c, f"(?s)^(.*?)[0-9]{{{digits}}}", "$1" + "*" * digits)


def digit_count(text: Column | str) -> Column:
    """Number of ASCII digits anywhere in the text (null for null)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.length(F.regexp_replace(c, "[^0-9]", ""))


def base64_key(text: Column | str) -> Column:
    """Standard Base64 of the UTF-8 bytes, without line breaks (null for null)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.base64(F.encode(c, "UTF-8")), "[\\r\\n]", "")


def redact(text: Column | str) -> Column:
    """First character, case kept, followed by ``***``."""
    c = F.col(text) if isinstance(text, str) else text
    return F.concat(F.substring(c, 1, 1), F.lit("***"))


def starts_with_c(location: Column | str) -> Column:
    """True when the location, uppercased, starts with the letter C."""
    c = F.col(location) if isinstance(location, str) else location
    return F.coalesce(F.upper(c).startswith("C"), F.lit(False))


def word_matches(text: Column | str, words: tuple[str, ...]) -> Column:
    """Array of the tokens of ``text`` equal to one of ``words``, in order.

    The text is lowercased and split at ASCII whitespace; tokens keep their
    punctuation, so ``good,`` is not ``good``.  Filtering inside the array
    keeps the exploded rows down to the matches.
    """
    c = F.col(text) if isinstance(text, str) else text
    tokens = F.split(F.lower(c), ASCII_BLANKS)
    allowed = [F.lit(w) for w in words]
    return F.filter(tokens, lambda t: t.isin(*allowed))


def sentiment_of(word: Column | str) -> Column:
    """'good' or 'bad' for a matched sentiment word."""
    c = F.col(word) if isinstance(word, str) else word
    return F.when(c.isin(*GOOD_WORDS), F.lit("good")).when(c.isin(*BAD_WORDS), F.lit("bad"))
