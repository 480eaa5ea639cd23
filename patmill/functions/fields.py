"""Per-record field rules as column expressions over the nested record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def patent_number(pn: str = "pn", kind: str = "kind_code") -> Column:
    """``pn`` + one space + raw kind code; NULL when either is NULL (no ``concat_ws``)."""
    return F.concat(F.col(pn), F.lit(" "), F.col(kind))


def earliest_priority_struct(priorities: str = "priorities") -> Column:
    """The priority with the smallest date string; list order breaks ties.

    Dates compare as text, never parsed. The struct orders by (date, index),
    so ``array_min`` returns the first of equal dates.
    """
    return F.array_min(F.transform(
        F.col(priorities),
        lambda p, i: F.struct(p["date"].alias("date"), i.alias("idx"), p["number"].alias("number"))))


def priorities_malformed(priorities: str = "priorities") -> Column:
    """NULL or empty list, any NULL date, or a winner without a number."""
    p = F.col(priorities)
    return (p.isNull() | (F.size(p) == 0)
            | F.exists(p, lambda x: x["date"].isNull())
            | earliest_priority_struct(priorities)["number"].isNull())


def format_priority(priorities: str = "priorities") -> Column:
    """``number (date)`` of the earliest priority; NULL when the number is NULL."""
    win = earliest_priority_struct(priorities)
    return F.concat(win["number"], F.lit(" ("), win["date"], F.lit(")"))


def publication_date(c: str = "publication_date") -> Column:
    """Strict ``yyyyMMdd``: eight ASCII digits naming a real date from year 0001."""
    s = F.col(c)
    parsed = F.try_to_date(s, "yyyyMMdd")
    ok = (F.length(s) == 8) & s.rlike("^[0-9]{8}$") & (F.substring(s, 1, 4) != "0000")
    return F.when(ok, parsed)


def is_blank(c: Column) -> Column:
    """Blank means NULL or the empty string; ``' '`` and ``'0'`` are values."""
    return c.isNull() | (c == "")


def first_index(arr: Column, pred) -> Column:
    """1-based index of the first element satisfying ``pred``, 0 when none."""
    return F.coalesce(F.array_position(F.transform(arr, pred), F.lit(True)), F.lit(0))


def lang_malformed(arr: Column) -> Column:
    """List NULL, or a NULL language before the first exact ``en``."""
    i_en = first_index(arr, lambda x: F.coalesce(x["lang"] == "en", F.lit(False)))
    i_null = first_index(arr, lambda x: x["lang"].isNull())
    return arr.isNull() | ((i_null > 0) & ((i_en == 0) | (i_null < i_en)))


def first_text_with_lang(arr: Column, lang: str) -> Column:
    """Text of the first element whose language is exactly ``lang``."""
    return F.get(F.filter(arr, lambda x: x["lang"] == lang), 0)["text"]
