"""Text column expressions: repairs, accent folding, search names, numbers.

Every function returns a Spark ``Column`` built from built-in functions, so it
runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from preciario import rules

# Java regex fragments. (?U) makes \s and \p classes Unicode-aware.
UNICODE_SPACE = r"(?U)\s"
# The characters that (?U)\s stands for.
WHITE_SPACE = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
_SPACE_RUN = r"(?U)\s+"
# A plain decimal number: optional sign, digits, optional point and digits.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c) -> Column:
    """Remove surrounding Unicode white space (``trim`` only removes spaces)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def collapse_spaces(c) -> Column:
    """Replace every run of Unicode white space by one space."""
    return F.regexp_replace(_col(c), _SPACE_RUN, " ")


def is_ascii(c) -> Column:
    """True when every character takes one byte; far cheaper than looking for the others."""
    return F.octet_length(_col(c)) == F.length(_col(c))


def _holds_any(text: Column, parts) -> Column:
    return reduce(lambda one, other: one | other, [F.instr(text, part) > 0 for part in parts], F.lit(False))


def repair_text(c, repairs=rules.TEXT_REPAIRS) -> Column:
    """Trim, lower-case, apply the ordered repairs, collapse white space.

    Null stays null. The repairs run one after another, so a later pair sees
    the output of the earlier ones.

    Damaged letters and odd white space are rare, and looking for each in turn
    costs more than all the rest of a text's cleaning. So most texts are told
    apart first: none of the repairs applies to a text that lacks one character
    of each.
    """
    c = _col(c)
    plain = F.lower(trim_unicode(c))
    signs = {next((ch for ch in damaged if not ch.isascii()), damaged) for damaged, _ in repairs}
    letters = "".join(sorted(sign for sign in signs if not sign.isascii()))
    damaged = _holds_any(F.lower(c), sorted(sign for sign in signs if sign.isascii()))
    tidy = is_ascii(c) & ~damaged & ~_holds_any(c, ("  ", *"\t\n\x0b\f\r"))
    if letters:
        damaged = damaged | F.lower(c).rlike(f"[{letters}]")
    pairs = F.array(*[F.struct(F.lit(old).alias("old"), F.lit(new).alias("new")) for old, new in repairs or [(" ", " ")]])
    repaired = F.aggregate(pairs, plain, lambda text, pair: F.replace(text, pair["old"], pair["new"]))
    return F.when(tidy, F.lower(F.trim(c))).otherwise(collapse_spaces(F.when(damaged, repaired).otherwise(plain)))


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Characters whose canonical decomposition is a base letter plus marks.

    Generated from the Unicode database for the Latin, Greek and Cyrillic
    blocks rather than written out by hand.
    """
    src, dst = [], []
    for code in list(range(0x00C0, 0x0530)) + list(range(0x1E00, 0x2000)):
        ch = chr(code)
        decomposed = unicodedata.normalize("NFD", ch)
        base = "".join(x for x in decomposed if not unicodedata.combining(x))
        if base != ch and len(base) == 1:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def fold_accents(c) -> Column:
    """Canonical decomposition, then drop combining marks: ``ñ`` becomes ``n``."""
    src, dst = _accent_table()
    return F.when(is_ascii(c), _col(c)).otherwise(F.regexp_replace(F.translate(_col(c), src, dst), r"\p{Mn}", ""))


def search_name(product, presentation, brand, repairs=rules.TEXT_REPAIRS) -> Column:
    """The accent-free, punctuation-free search name of a product.

    Each part is repaired (null as empty), the three are joined with spaces
    and repaired again; accents and punctuation go, and one-character words
    are dropped.
    """
    parts = [F.coalesce(repair_text(p, repairs), F.lit("")) for p in (product, presentation, brand)]
    return search_name_from_clean(*parts, repairs=repairs)


def search_name_from_clean(product, presentation, brand, repairs=rules.TEXT_REPAIRS) -> Column:
    """``search_name`` for parts that are already repaired and never null."""
    joined = repair_text(F.concat_ws(" ", _col(product), _col(presentation), _col(brand)), repairs)
    bare = F.regexp_replace(fold_accents(joined), r"(?U)[^\p{L}\p{N}_\s]", "")
    # White space is single spaces by now, or several where punctuation stood between them.
    return F.btrim(F.regexp_replace(bare, r"(?U)(?<!\S)\S?( +|$)", ""))


def is_number(c) -> Column:
    """True when the trimmed text is a plain decimal number."""
    return F.coalesce(trim_unicode(c).rlike(NUMBER_PATTERN), F.lit(False))


def to_number(c) -> Column:
    """The trimmed text as a double, or null when it is not a plain number."""
    t = trim_unicode(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_date(c, formats=rules.DATE_FORMATS) -> Column:
    """The first format that reads the whole text, as a time in UTC whatever the session's zone, else null."""
    local = F.coalesce(*[F.try_to_timestamp(_col(c), F.lit(fmt)) for fmt in formats])
    return F.from_utc_timestamp(local, F.current_timezone())


def capitalize_first(c) -> Column:
    """First character upper-cased, the rest lower-cased; empty stays empty."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def last_position(text, pattern) -> Column:
    """0-based start of the last occurrence of ``pattern`` in ``text``.

    -1 when absent; an empty pattern's last position is the text length.
    """
    text, pattern = _col(text), _col(pattern)
    hit = F.instr(F.reverse(text), F.reverse(pattern))
    return F.when(hit > 0, F.length(text) - F.length(pattern) - (hit - 1)).otherwise(F.lit(-1))
