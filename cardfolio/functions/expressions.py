"""Column expressions shared by the catalog operators.

Every function here returns a ``pyspark.sql.Column`` built only from Spark's
built-in functions, so the expressions stay inside whole-stage code generation
(or, for the lambda array functions, inside the JVM) and never call Python per
row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardfolio import rules

# RFC 4122 name-space id for DNS names, as 32 hex digits.
DNS_NAMESPACE_HEX = "6ba7b8109dad11d180b400c04fd430c8"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uuid5(name: Column | str, namespace_hex: str = DNS_NAMESPACE_HEX) -> Column:
    """RFC 4122 version-5 UUID of a UTF-8 name, as lower-case hex with hyphens.

    SHA-1 runs over the 16 namespace bytes followed by the name bytes; the
    version nibble becomes 5 and the variant bits become 10xx.  Null names give
    null.
    """
    digest = F.sha1(F.concat(F.unhex(F.lit(namespace_hex)), F.encode(_col(name), "UTF-8")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    return F.when(
        _col(name).isNotNull(),
        F.concat_ws(
            "-",
            F.substring(digest, 1, 8),
            F.substring(digest, 9, 4),
            F.concat(F.lit("5"), F.substring(digest, 14, 3)),
            F.concat(variant, F.substring(digest, 18, 3)),
            F.substring(digest, 21, 12),
        ),
    )


def fold_ascii(c: Column | str) -> Column:
    """Fold Latin letters with diacritics to ASCII; Æ, æ and ß expand to two letters."""
    out = _col(c)
    for src, dst in rules.ASCII_EXPANSIONS:
        out = F.replace(out, F.lit(src), F.lit(dst))
    return F.translate(out, rules.ASCII_FOLD_FROM, rules.ASCII_FOLD_TO)


def symbol_score(cost: Column | str) -> Column:
    """Mana value of a cost string: the sum over its ``{...}`` symbols.

    An integer symbol counts its value, X/Y/Z count 0, a symbol starting with H
    counts 0.5, ``n/...`` counts n and anything else counts 1.  Null or empty
    cost gives 0.
    """
    symbols = F.regexp_extract_all(F.coalesce(_col(cost), F.lit("")), F.lit(r"\{([^}]*)\}"), 1)

    def score(s: Column) -> Column:
        return (
            F.when(s.rlike(r"^[0-9]+$"), s.try_cast("double"))
            .when(s.isin("X", "Y", "Z"), F.lit(0.0))
            .when(s.startswith("H"), F.lit(0.5))
            .when(s.rlike(r"^[0-9]+/"), F.regexp_extract(s, r"^([0-9]+)/", 1).try_cast("double"))
            .otherwise(F.lit(1.0))
        )

    return F.aggregate(F.transform(symbols, score), F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(1.0)))


def symbol_set(text: Column | str, alphabet: Sequence[str] = rules.COLOR_ORDER) -> Column:
    """Distinct alphabet letters found in ``text``, in alphabet order; null gives []."""
    t = F.coalesce(_col(text), F.lit(""))
    return F.filter(F.array(*[F.lit(a) for a in alphabet]), lambda a: F.instr(t, a) > 0)


def sort_by_rank(arr: Column | str, ranking: Sequence[str], null_as_empty: bool = False) -> Column:
    """Order array elements by a domain ranking; unknown values go last, alphabetically.

    Repeated values are kept.  A null array stays null unless ``null_as_empty``.
    """
    a = _col(arr)
    if null_as_empty:
        a = F.coalesce(a, F.array().cast("array<string>"))
    unknown = len(ranking)

    def rank(x: Column) -> Column:
        expr = None
        for i, v in enumerate(ranking):
            expr = F.when(x == v, F.lit(i)) if expr is None else expr.when(x == v, F.lit(i))
        return expr.otherwise(F.lit(unknown))

    keyed = F.transform(a, lambda x: F.struct(rank(x).alias("r"), x.alias("v")))
    return F.transform(F.sort_array(keyed), lambda s: s["v"])


def capitalize_first(c: Column | str) -> Column:
    """First character upper-cased, the rest lower-cased (``not_legal`` -> ``Not_legal``)."""
    s = _col(c)
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))


def bracket_loyalty(text: Column | str) -> Column:
    """Wrap a leading signed loyalty cost of each line in brackets: ``+1:`` -> ``[+1]:``."""
    return F.regexp_replace(_col(text), r"(?md)^([+−-](?:[0-9]+|X)):", "[$1]:")


def strip_leading_zeros(c: Column | str) -> Column:
    """Collector number without leading zeros; an all-zero number keeps one zero."""
    return F.regexp_replace(_col(c), r"^0+(?=.)", "")


def digits_value(c: Column | str, missing: int = 100000) -> Column:
    """All digits of the text concatenated, read as an integer; ``missing`` when none."""
    digits = F.regexp_replace(F.coalesce(_col(c), F.lit("")), r"[^0-9]", "")
    return F.coalesce(F.nullif(digits, F.lit("")).try_cast("decimal(38,0)"), F.lit(missing).cast("decimal(38,0)"))


def natural_number_key(number: Column | str, side: Column | str | None = None) -> Column:
    """Sort key for collector numbers: numeric value, pure numbers first, fewer digits, side, text.

    ``1, 2a, 2b, 3`` sorts in that order.  Nulls in the side sort first.
    """
    n = _col(number)
    digits = F.regexp_replace(F.coalesce(n, F.lit("")), r"[^0-9]", "")
    fields = [
        digits_value(n).alias("value"),
        F.when(n.rlike(r"^[0-9]+$"), F.lit(0)).otherwise(F.lit(1)).alias("non_numeric"),
        F.length(digits).alias("n_digits"),
    ]
    if side is not None:
        fields.append(_col(side).alias("side"))
    fields.append(n.alias("number"))
    return F.struct(*fields)


def title_words(c: Column | str) -> Column:
    """Python-style title case: a letter following a non-letter is upper-cased, others lowered."""
    s = F.lower(_col(c))
    # Split into alternating runs of letters and non-letters, upper-case each run's first letter.
    runs = F.regexp_extract_all(s, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    return F.array_join(F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.substring(r, 2, 1 << 30))), "")


def empty_string_array() -> Column:
    """An empty ``array<string>`` literal (a typed default for list columns)."""
    return F.array().cast("array<string>")


def part_side(pos: Column) -> Column:
    """Side letter of a 0-based part index: a..e for 0-4 and ``a`` from 5 on; null stays null."""
    letters = F.array(*[F.lit(s) for s in rules.SIDE_LETTERS])
    return F.when(pos.isNull(), F.lit(None).cast("string")).when(
        pos < len(rules.SIDE_LETTERS), F.element_at(letters, (pos + 1).cast("int"))
    ).otherwise(F.lit(rules.SIDE_LETTERS[0]))


def parse_money(text: Column | str) -> Column:
    """A price text as a double: surrounding blanks, ``$`` and ``,`` removed; null when empty or not a number."""
    cleaned = F.nullif(F.regexp_replace(F.trim(_col(text)), r"[$,]", ""), F.lit(""))
    return cleaned.try_cast("decimal(38,10)").cast("double")


def repair_repeated_name(name: Column | str) -> Column:
    """``A // B // A`` (a third part repeating the first) becomes ``A // B // A // B``; other names are unchanged."""
    return F.regexp_replace(_col(name), r"^(.+) // (.+) // \1$", "$1 // $2 // $1 // $2")
