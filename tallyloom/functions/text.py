"""Splitting, cleaning and tokenizing text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters: space, tab, LF, VT, FF, CR.
ASCII_WHITESPACE = " \t\n\x0b\f\r"
# In Spark's (Java) regular expressions \s is exactly that set.
WS_RUN = r"\s+"
# Unicode punctuation (P*), symbols (S*) and numbers (N*): deleted from words.
NOT_WORD_CHARS = r"[\p{P}\p{S}\p{N}]"
# Raw-token separators: a run of ASCII whitespace, or a single comma.
TOKEN_SEPARATOR = r"\s+|,"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Remove surrounding ASCII whitespace (not Unicode spaces)."""
    return F.trim(col_(c), F.lit(ASCII_WHITESPACE))


def base_name(path: str | Column) -> Column:
    """Text after the last '/', unchanged (blanks, '+' and Unicode kept)."""
    return F.substring_index(col_(path), "/", -1)


def word_pieces(line: str | Column) -> Column:
    """array<string> of a line's pieces with non-word characters deleted;
    may hold empty strings. Explode it and drop the empty pieces (a plain
    filter after the explode stays in generated code)."""
    return F.split(F.regexp_replace(col_(line), NOT_WORD_CHARS, ""), WS_RUN)


def clean_words(line: str | Column) -> Column:
    """array<string> of cleaned words of a line.

    The line splits on runs of ASCII whitespace; every punctuation, symbol
    and number character is deleted from each piece and empty pieces are
    dropped. Deleting before splitting is equivalent, because no whitespace
    character belongs to those categories, and costs one regex pass per line.
    """
    return F.array_remove(word_pieces(line), "")


def raw_tokens(line: str | Column) -> Column:
    """array<string> of raw tokens, with the classic Java ``split`` rules.

    Separators are whitespace runs and single commas. Empty pieces are kept
    except trailing ones; a line of separators only gives no token, and the
    empty line gives one empty token.
    """
    c = col_(line)
    body = F.rtrim(c, F.lit(ASCII_WHITESPACE + ","))
    return (F.when(c == "", F.array(F.lit("")))
            .when(body == "", F.array().cast("array<string>"))
            .otherwise(F.split(body, TOKEN_SEPARATOR)))


def list_members(members: str | Column) -> Column:
    """array<string> of comma-separated members, trailing empties dropped.

    Inner empty members and members with blanks are kept as written; an empty
    list gives an empty array.
    """
    body = F.rtrim(col_(members), F.lit(","))
    return (F.when(body == "", F.array().cast("array<string>"))
            .otherwise(F.split(body, ",")))


def before_first(c: str | Column, sep: str) -> Column:
    """Text before the first ``sep`` (the whole text when it is absent)."""
    return F.substring_index(col_(c), sep, 1)


def after_first(c: str | Column, sep: str) -> Column:
    """Text after the first ``sep``; the empty string when it is absent."""
    c = col_(c)
    pos = F.instr(c, sep)
    return F.when(pos > 0, F.substr(c, pos + F.lit(len(sep)))).otherwise(F.lit(""))


def has(c: str | Column, sep: str) -> Column:
    return F.instr(col_(c), sep) > 0


def leading_fields(line: str | Column, count: int) -> list[Column]:
    """The first ``count`` whitespace-separated fields; NULL where absent.

    Fields are the pieces between runs of ASCII whitespace, ignoring leading
    and trailing whitespace. One pattern anchored at the start of the line
    reads them, so a long tail such as a multi-kilobyte query string is never
    scanned or split.
    """
    pattern = r"^\s*(\S+)" + r"(?:\s+(\S+))?" * (count - 1)
    c = col_(line)
    return [F.nullif(F.regexp_extract(c, pattern, i + 1), F.lit("")) for i in range(count)]
