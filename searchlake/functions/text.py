"""Text functions that stay inside the JVM.

Spark has no Unicode normalisation function, so accent folding is expressed
with built-ins: NFKD followed by deleting every non-ASCII character is a
per-code-point mapping (canonical reordering only moves combining marks, which
are deleted anyway). The mapping is generated once from Python's
``unicodedata`` and applied with ``translate`` (code points that fold to one
ASCII character) and a literal map (the few that fold to several, such as
ligatures and circled numbers). Everything that folds to nothing is removed by
one regular expression.
"""

from __future__ import annotations

import functools
import json
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

GENRE_SEPARATORS = "[|,/;]"
GENRE_JOINER = "; "
# Whitespace that Python's str.strip() removes (Unicode White_Space plus the
# information separators), written as a Java regex class.
_WS = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


@functools.lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, dict[str, str], str]:
    """(from, to) for ``translate``, the multi-character folds, and their keys as one string."""
    singles_from, singles_to, multi = [], [], {}
    for cp in range(0x80, 0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        folded = "".join(c for c in unicodedata.normalize("NFKD", ch) if ord(c) < 128)
        if len(folded) == 1:
            singles_from.append(ch)
            singles_to.append(folded)
        elif len(folded) > 1:
            multi[ch] = folded
    return "".join(singles_from), "".join(singles_to), multi, "".join(multi)


def fold_accents(c: Column, map_d_stroke: bool = False) -> Column:
    """Unicode NFKD, then delete everything outside ASCII (``Đảo`` gives ``ao``).

    With ``map_d_stroke`` the letters ``Đ``/``đ`` (which have no decomposition)
    first become ``D``/``d``, as genre names need.
    """
    src, dst, multi, keys = _fold_tables()
    x = F.translate(c, "Đđ", "Dd") if map_d_stroke else c
    # One JSON literal parsed into a map: the optimizer folds it into a single
    # constant, and the expression stays small to build and analyse.
    mapping = F.from_json(F.lit(json.dumps(multi, ensure_ascii=False)), "map<string,string>")
    expanded = F.array_join(
        F.transform(F.regexp_extract_all(x, F.lit("(?s)."), 0),
                    lambda ch: F.coalesce(F.try_element_at(mapping, ch), ch)),
        "",
    )
    # Deleting the multi-character code points shortens the text only when it
    # holds one; this test is far cheaper than a regex over a large class.
    has_multi = F.length(F.translate(x, keys, "")) < F.length(x)
    x = F.when(has_multi, expanded).otherwise(x)
    x = F.translate(x, src, dst)
    return F.regexp_replace(x, r"[^\x00-\x7F]", "")


def slugify(c: Column, map_d_stroke: bool = False, null_as: str | None = None) -> Column:
    """URL slug: fold accents, lower-case, each run outside ``a-z0-9`` becomes ``-``, no edge dashes.

    ``null_as`` replaces a null input before slugging (the keyword matcher
    slugs a missing keyword as the text ``None``, which gives ``none``).
    """
    x = F.coalesce(c, F.lit(null_as)) if null_as is not None else c
    x = F.lower(fold_accents(x, map_d_stroke))
    x = F.regexp_replace(x, "[^a-z0-9]+", "-")
    return F.regexp_replace(x, "^-+|-+$", "")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing whitespace as Python's ``str.strip`` does."""
    return F.regexp_replace(c, f"^{_WS}+|{_WS}+$", "")


def genre_items(c: Column) -> Column:
    """Genre list split on ``|``, ``,``, ``/`` or ``;``; items stripped, blanks dropped, order and repeats kept."""
    items = F.transform(F.split(F.coalesce(c, F.lit("")), GENRE_SEPARATORS), strip_ws)
    return F.filter(items, lambda s: F.length(s) > 0)


def normalize_genres(c: Column) -> Column:
    """Genre list joined with ``"; "`` (``""`` when it has no items)."""
    return F.array_join(genre_items(c), GENRE_JOINER)


def split_pair(c: Column, sep: str = ":") -> tuple[Column, Column]:
    """Trimmed first and second pieces of ``c`` split on ``sep``; later pieces are ignored.

    A missing second piece is null.
    """
    parts = F.split(c, sep)
    return F.trim(F.get(parts, 0)), F.trim(F.get(parts, 1))


def split_levels(c: Column, n: int = 4, sep: str = ";") -> list[Column]:
    """The first ``n`` trimmed items of a delimited list as columns, padded with null."""
    parts = F.split(c, sep)
    return [F.trim(F.get(parts, i)) for i in range(n)]


def clean_text(c: Column) -> Column:
    """Null to ``""``, each newline to a space, then strip surrounding whitespace."""
    return strip_ws(F.regexp_replace(F.coalesce(c, F.lit("")), "\n", " "))


def norm(c: Column) -> Column:
    """``lower(trim(c))``, the label normalisation all dimensions share."""
    return F.lower(F.trim(c))
