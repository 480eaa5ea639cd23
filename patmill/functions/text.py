"""Text cleaning expressions for abstract and title text.

All three are built-in column expressions (regular expressions and literal
replacements), so they run inside whole-stage code generation with no
Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_control_chars(c: Column) -> Column:
    """Delete every Unicode control character (category Cc: U+0000-U+001F and
    U+007F-U+009F, so tab, newline and U+0085 too); NULL becomes ``''``."""
    return F.regexp_replace(F.coalesce(c, F.lit("")), r"\p{Cc}", "")


# Mis-decoded sequence and the character it should have been, applied once
# each in this order (written as code points because several look alike).
MOJIBAKE_REPAIRS = [
    ("Î±", "α"),
    ("Î²", "β"),
    ("Î³", "γ"),
    ("IÂ´", "δ"),
    ("Îµ", "ε"),
    ("Î¶", "ζ"),
    ("Î·", "η"),
    ("Î¹", "ι"),
    ("Îº", "κ"),
    ("Î»", "λ"),
    ("Î¼", "μ"),
    ("Ïƒ", "σ"),
    ("Ï‰", "ω"),
    ("â€²", "ʹ"),
    ("â€³", "ʺ"),
    ("Â®", "®"),
    ("Â±", "±"),
    ("Â©", "©"),
    ("â€“", "-"),
    ("â€”", "-"),
    ("Ã—", "x"),
    ("Â°", "°"),
]


def repair_mojibake(c: Column, repairs=MOJIBAKE_REPAIRS) -> Column:
    """Apply literal replacements once each, in order; NULL stays NULL."""
    out = c
    for bad, good in repairs:
        out = F.replace(out, F.lit(bad), F.lit(good))
    return out


# Inline markup rules, applied once each in this order. Each is (opening tag
# pattern, closing tag pattern or None for a lone tag, new tag name or None,
# content action: "keep", "upper" or "drop").
MARKUP_RULES = [
    ("i", "i", "italic", "keep"),
    ("b", "b", "bold", "keep"),
    ("b [^>]*", "b", "bold", "keep"),
    ("font [^>]*small *- *caps[^>]*", "font", None, "upper"),
    ("smallcaps", "smallcaps", None, "upper"),
    ("smallcaps [^>]*", "smallcaps", None, "upper"),
    ("imageobject [^>]*", "imageobject", None, "keep"),
    ("superscript", "superscript", "sup", "keep"),
    ("sup [^>]*", "sup", "sup", "keep"),
    ("sub [^>]*", "sub", "sub", "keep"),
    ("subscript", "subscript", "sub", "keep"),
    ("ce:hsp [^>]*", "ce:hsp", None, "keep"),
    ("ce:glyph [^>]*", "ce:glyph", None, "keep"),
    ("math [^>]*", "math [^>]*", None, "drop"),
    ("mml:math [^>]*", "mml:math [^>]*", None, "drop"),
    ("sec sec-type=[^>]*", "sec sec-type=[^>]*", None, "drop"),
    ("br ", None, None, "drop"),
    ("url [^>]*", "url [^>]*", None, "keep"),
    ("http: [^>]*", "http:", None, "keep"),
]

# ``(?d)``: only ``\n`` ends a line, so ``.`` also matches ``\r`` and U+0085.
_LINE_MODE = "(?d)"


def _rule_pattern(open_tag: str, close_tag: str | None) -> str:
    if close_tag is None:
        return f"{_LINE_MODE}<{open_tag}/>"
    return f"{_LINE_MODE}<{open_tag}>(.*?)</{close_tag}>"


def _upper_matches(text: Column, pattern: str) -> Column:
    """Replace each match by its upper-cased first group.

    Spark's ``regexp_replace`` cannot call a function per match, so the text
    is split on the pattern and the upper-cased groups are zipped back in.
    """
    def rebuild(t: Column) -> Column:
        parts = F.split(t, pattern, -1)
        groups = F.regexp_extract_all(t, F.lit(pattern), 1)
        rest = F.zip_with(groups, F.slice(parts, 2, 1 << 30), lambda g, p: F.concat(F.upper(g), p))
        return F.when(t.isNull(), t).otherwise(F.concat(F.get(parts, 0), F.array_join(rest, "")))
    # Bind the input once: the text is used three times above, and the earlier
    # rules that produce it must not run three times per upper-casing rule.
    return F.get(F.transform(F.array(text), rebuild), 0)


def normalize_markup(c: Column, rules=MARKUP_RULES) -> Column:
    """Rename, unwrap, upper-case or drop inline tags by the ordered rules."""
    out = c
    for open_tag, close_tag, new_tag, action in rules:
        pattern = _rule_pattern(open_tag, close_tag)
        if action == "upper":
            out = _upper_matches(out, pattern)
            continue
        if action == "drop" or close_tag is None:
            body = ""
        else:
            body = "$1"
        replacement = f"<{new_tag}>{body}</{new_tag}>" if new_tag else body
        out = F.regexp_replace(out, pattern, replacement)
    return out
