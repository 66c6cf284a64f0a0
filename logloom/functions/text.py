"""Text splitting and rendering, as Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(c) -> Column:
    """Split at every single space U+0020, keeping empty pieces.

    Nothing else separates words: tabs, punctuation, case and Unicode are
    kept.  An empty line gives one empty word; n spaces give n + 1 pieces.
    """
    return F.split(_as_col(c), " ", -1)


def split_lines(c) -> Column:
    """Split a multi-line text at CRLF, CR or LF; a trailing break gives a final empty line."""
    return F.split(_as_col(c), "\r\n|\r|\n", -1)


def split_text_words(c) -> Column:
    """Words of a multi-line text in one pass: split at CRLF, CR, LF or a single space.

    The pieces are exactly those of :func:`split_lines` followed by
    :func:`split_words` on every line, in order, without the intermediate
    rows.
    """
    return F.split(_as_col(c), "\r\n|\r|\n| ", -1)


def python_tuple_text(word, count) -> Column:
    """Render ``(word, count)`` the way Python 3 prints the tuple.

    The word is quoted with single quotes, or with double quotes when it holds
    a single quote and no double quote.  Inside the quotes a backslash becomes
    ``\\\\``, a tab ``\\t`` and the chosen quote gets a backslash; every other
    character is written as it is.
    """
    w = _as_col(word)
    use_double = w.contains("'") & ~w.contains('"')
    body = F.replace(F.replace(w, F.lit("\\"), F.lit("\\\\")), F.lit("\t"), F.lit("\\t"))
    body = F.when(use_double, body).otherwise(F.replace(body, F.lit("'"), F.lit("\\'")))
    quote = F.when(use_double, F.lit('"')).otherwise(F.lit("'"))
    return F.concat(
        F.lit("("), quote, body, quote, F.lit(", "), _as_col(count).cast("string"), F.lit(")")
    )
