"""Column expressions that turn free-text basket items into search terms.

An item such as ``'500gr jamón'`` becomes a quantity (0.5), a term
(``'jamon'``), its tokens and stems, the catalog field it searches and the
phrases that exclude a match. All steps are built-in array and string
expressions, evaluated once per item before any join with the catalog.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from preciario import rules
from preciario.functions.text import fold_accents, trim_unicode

# A leading number, letters (a unit or a word), an optional x or *, the rest.
QUANTITY_PATTERN = r"(?s)^([0-9]+(?:\.[0-9]+)?)\s*([a-z]*)\s*[x*]?\s*(.*)$"
# A head, a space, a number, an optional space and a unit at the very end.
TRAILING_QUANTITY_PATTERN = (
    r"(?s)^(.*\S) ([0-9]+(?:\.[0-9]+)?) ?(l|lt|lts|litro|litros|kg|kilo|kilos|g|gr|gramos|ml|pz|piezas)$"
)
_WORD_SPLIT = r"(?U)\s+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def string_array(values) -> Column:
    """A literal ``array<string>``; empty lists keep the element type."""
    if not values:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(v) for v in values])


def string_map(mapping: dict) -> Column:
    """A literal ``map<string, string>``."""
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def number_map(mapping: dict) -> Column:
    """A literal ``map<string, double>``."""
    return F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(float(v)))])


def phrase_map(mapping: dict) -> Column:
    """A literal ``map<string, array<string>>``."""
    return F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), string_array(list(v)))])


def normalize_item(c) -> Column:
    """Trimmed, lower-cased and accent-free item text."""
    return fold_accents(F.lower(trim_unicode(c)))


def item_quantity(item_text, units=rules.UNIT_FACTORS) -> tuple[Column, Column]:
    """(quantity, text) read from the front of an item.

    A unit word scales the number and is removed; another word stays in the
    text; with no leading number the quantity is 1.
    """
    s = normalize_item(item_text)
    matched = s.rlike(QUANTITY_PATTERN)
    n = F.regexp_extract(s, QUANTITY_PATTERN, 1).try_cast("double")
    unit = F.regexp_extract(s, QUANTITY_PATTERN, 2)
    rest = F.regexp_extract(s, QUANTITY_PATTERN, 3)
    factor = F.try_element_at(number_map(units), unit)
    quantity = F.when(matched & factor.isNotNull(), n * factor).when(matched, n).otherwise(F.lit(1.0))
    text = (
        F.when(matched & factor.isNotNull(), rest)
        .when(matched & (unit != ""), F.concat(unit, F.lit(" "), rest))
        .when(matched, rest)
        .otherwise(s)
    )
    return quantity, text


def item_term(text, stop_words=rules.STOP_WORDS, synonyms=rules.SYNONYMS) -> Column:
    """Stop words dropped and synonyms mapped; the text itself if nothing is left."""
    words = F.filter(F.split(_col(text), _WORD_SPLIT), lambda w: w != "")
    kept = F.filter(words, lambda w: ~F.array_contains(string_array(stop_words), w))
    mapped = F.transform(kept, lambda w: F.coalesce(F.try_element_at(string_map(synonyms), w), w))
    return F.when(F.size(mapped) > 0, F.array_join(mapped, " ")).otherwise(_col(text))


def term_tokens(term) -> Column:
    """Words of 3 or more characters, or the whole term when there is none."""
    long_words = F.filter(F.split(_col(term), _WORD_SPLIT), lambda w: F.length(w) >= 3)
    return F.when(F.size(long_words) > 0, long_words).otherwise(F.array(_col(term)))


def token_stems(tokens) -> Column:
    """Each token loses one final ``s`` when longer than 3 characters."""
    return F.transform(
        _col(tokens),
        lambda t: F.when((F.length(t) > 3) & t.endswith("s"), F.substring(t, F.lit(1), F.length(t) - 1)).otherwise(t),
    )


def uses_product_field(tokens, produce=rules.PRODUCE_WORDS) -> Column:
    """True when a token names fresh produce."""
    return F.coalesce(F.arrays_overlap(_col(tokens), string_array(produce)), F.lit(False))


def exclusion_phrases(tokens, term, exclusions=rules.EXCLUSIONS) -> Column:
    """Phrases each token excludes, in order, minus those inside the term."""
    listed = F.flatten(
        F.transform(
            _col(tokens),
            lambda t: F.coalesce(F.try_element_at(phrase_map(exclusions), t), string_array([])),
        )
    )
    return F.filter(listed, lambda p: F.instr(_col(term), p) == 0)


def front_quantity(item_text, names=rules.TRAILING_UNIT_NAMES) -> Column:
    """``'leche entera 6l'`` becomes ``'6 litros leche entera'``."""
    t = F.regexp_replace(_col(item_text), r"(?U)\s+", " ")
    pat = TRAILING_QUANTITY_PATTERN
    moved = F.concat_ws(
        " ",
        F.regexp_extract(t, pat, 2),
        F.try_element_at(string_map(names), F.regexp_extract(t, pat, 3)),
        F.regexp_extract(t, pat, 1),
    )
    return F.when(t.rlike(pat), moved).otherwise(t)
