"""Column-level building blocks: dataset names, flags, keys and text features."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from bugscope import rules

# Unicode white space as Java regular expressions understand it.
WHITE_SPACE = r"\p{IsWhite_Space}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dataset_name(export_file: Column | str = "export_file") -> Column:
    """Dataset of an export: the file name without directory and without a
    final ``.csv.bz2`` or ``.csv``; case is kept."""
    base = F.regexp_replace(_col(export_file), r"^.*/", "")
    return F.regexp_replace(base, r"(\.csv\.bz2|\.csv)$", "")


def summary_text(summary: Column | str = "summary") -> Column:
    """Lower-cased summary, untrimmed; NULL when the summary is NULL or empty."""
    s = _col(summary)
    return F.when(s != "", F.lower(s))


def is_open(status: Column | str = "status", statuses: Iterable[str] = rules.OPEN_STATUSES) -> Column:
    """Exact, case-sensitive match against the open statuses; never NULL."""
    return F.coalesce(_col(status).isin(list(statuses)), F.lit(False))


def is_closed(status: Column | str = "status", statuses: Iterable[str] = rules.CLOSED_STATUSES) -> Column:
    return F.coalesce(_col(status).isin(list(statuses)), F.lit(False))


def is_fixed(resolution: Column | str = "resolution", fixed: str = rules.FIXED_RESOLUTION) -> Column:
    return F.coalesce(_col(resolution) == F.lit(fixed), F.lit(False))


def category_flag(text: Column | str, keywords: Iterable[str]) -> Column:
    """True when any keyword occurs in ``text`` as a substring; False for NULL text."""
    t = _col(text)
    hit = None
    keywords = dict.fromkeys(keywords)
    # A keyword that holds another one finds nothing new.
    for k in [k for k in keywords if not any(other in k for other in keywords if other != k)]:
        c = t.contains(k)
        hit = c if hit is None else (hit | c)
    return F.coalesce(hit, F.lit(False))


def category_flags(text: Column | str, categories: dict[str, Iterable[str]] | None = None) -> dict[str, Column]:
    """One boolean column per keyword category."""
    categories = categories or rules.CATEGORY_KEYWORDS
    return {name: category_flag(text, kws) for name, kws in categories.items()}


def year_key(changed: Column | str = "changed") -> Column:
    """Four-digit year of the change time, as text."""
    return F.lpad(F.year(_col(changed)).cast("string"), 4, "0")


def hour_key(changed: Column | str = "changed") -> Column:
    """Wall-clock hour '00'..'23' read from the stored value; ``hour`` on a
    timestamp without time zone never shifts for daylight saving."""
    return F.lpad(F.hour(_col(changed)).cast("string"), 2, "0")


def raw_function_mentions(text: Column | str) -> Column:
    """Array of function-like names found left to right in ``text``, still with
    their parentheses; NULL when the text can't hold any."""
    possible = _col(text).contains("()") | _col(text).rlike(rules.FUNCTION_UNDERSCORES)
    return F.when(possible, F.regexp_extract_all(_col(text), F.lit(rules.FUNCTION_PATTERN), 0))


def function_name(mention: Column | str) -> Column:
    """A mention without its parentheses. Spaces and dots are kept."""
    return F.translate(_col(mention), "()", "")


def function_mentions(text: Column | str, pattern: str = rules.FUNCTION_PATTERN) -> Column:
    """Array of function-like names found left to right in ``text``, with every
    parenthesis removed. Spaces and dots inside a match are kept."""
    matches = F.regexp_extract_all(_col(text), F.lit(pattern), 0)
    return F.transform(matches, function_name)


def name_tokens(assignee: Column | str = "assignee", pattern: str = rules.NAME_TOKEN_PATTERN) -> Column:
    """Distinct maximal runs of a-z in a login, taken without lower-casing."""
    return F.array_distinct(F.regexp_extract_all(_col(assignee), F.lit(pattern), 0))


def summary_words(summary: Column | str = "summary", min_length: int = rules.MIN_WORD_LENGTH) -> Column:
    """Words of the lower-cased summary split on single spaces, keeping those of
    at least ``min_length`` characters; punctuation, tabs and newlines stay
    inside a word."""
    parts = F.split(F.lower(_col(summary)), " ", -1)
    return F.filter(parts, lambda w: F.length(w) >= min_length)


def unicode_trim(s: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(s), rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def normalized_form(summary: Column | str = "summary") -> Column:
    """Lower-cased summary with outer white space removed and inner runs of
    white space collapsed to one space."""
    trimmed = unicode_trim(F.lower(_col(summary)))
    return F.regexp_replace(trimmed, rf"{WHITE_SPACE}+", " ")


def is_blank(s: Column | str) -> Column:
    """Non-empty and made only of Unicode white space."""
    return _col(s).rlike(rf"^{WHITE_SPACE}+$")


def is_padded(s: Column | str) -> Column:
    """Starts or ends with Unicode white space (blank values included)."""
    return _col(s).rlike(rf"^{WHITE_SPACE}|{WHITE_SPACE}$")
