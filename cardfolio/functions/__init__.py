"""Column expressions built from Spark's built-in functions."""

from cardfolio.functions.expressions import (
    bracket_loyalty,
    capitalize_first,
    digits_value,
    fold_ascii,
    natural_number_key,
    repair_repeated_name,
    parse_money,
    part_side,
    sort_by_rank,
    strip_leading_zeros,
    symbol_score,
    symbol_set,
    title_words,
    uuid5,
)
