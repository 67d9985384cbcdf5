"""Column expressions shared by the jobs. All are Spark built-ins and stay inside generated code."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from foodweb import rules


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_scheme(identifier) -> Column:
    """Naming scheme of an id: the text before its first colon, or the whole id without one."""
    return F.substring_index(col(identifier), ":", 1)


def parse_int32(text) -> Column:
    """A signed 32-bit decimal integer (optional minus, digits only, in range), else NULL."""
    text = col(text)
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("int"))


def species_code(identifier, prefix: str = rules.SPECIES_CODE_PREFIX) -> Column:
    """The integer species code of a predator id that starts with `prefix`, else NULL."""
    identifier = col(identifier)
    rest = F.substring(identifier, len(prefix) + 1, 1 << 30)
    return F.when(identifier.startswith(prefix), parse_int32(rest))


def strip_code_prefix(identifier, prefix: str = rules.SPECIES_CODE_PREFIX) -> Column:
    """The id with a leading `prefix` removed, read as an integer; NULL when that fails."""
    identifier = col(identifier)
    rest = F.when(identifier.startswith(prefix), F.substring(identifier, len(prefix) + 1, 1 << 30)).otherwise(identifier)
    return parse_int32(rest)


def split_path(path) -> Column:
    """Split a pipe-delimited lineage on every bar and trim U+0020 spaces from each part.

    Empty parts stay as empty strings so that the parallel id, name and rank lists keep their positions.
    """
    return F.transform(F.split(col(path), r"\|", -1), lambda part: F.trim(part))


def part_at_rank(parts, ranks, rank: str) -> Column:
    """The element of `parts` at the first position whose rank is exactly `rank`; empty or missing is NULL."""
    position = F.array_position(col(ranks), F.lit(rank))
    value = F.get(col(parts), (position - 1).cast("int"))
    return F.when(position > 0, F.nullif(value, F.lit("")))


def any_of(parts, names) -> Column:
    """True when the array holds any of the names (a NULL array gives false)."""
    if not names:
        return F.lit(False)
    return F.coalesce(F.arrays_overlap(col(parts), F.array(*[F.lit(n) for n in names])), F.lit(False))


def category_flag(parts, name: str, includes, excludes) -> Column:
    """0/1 flag of one diet category for a lineage given as an array of names."""
    if not includes and not excludes:
        hit = F.coalesce(F.array_contains(col(parts), F.lit(name)), F.lit(False))
    elif not includes:
        hit = F.lit(False)
    else:
        hit = any_of(parts, includes) & ~any_of(parts, excludes)
    return hit.cast("int")


def category_flags(parts, categories=rules.DIET_CATEGORIES) -> list[Column]:
    return [category_flag(parts, name, inc, exc).alias(name) for name, inc, exc in categories]


def rename_exact(value, rule_list) -> Column:
    """Replace a whole value by its canonical name, following the ordered rules to their end."""
    mapping = rules.composed_synonyms(rule_list)
    value = col(value)
    if not mapping:
        return value
    expr = F.when(value == F.lit(next(iter(mapping))), F.lit(mapping[next(iter(mapping))]))
    for variant, canonical in list(mapping.items())[1:]:
        expr = expr.when(value == F.lit(variant), F.lit(canonical))
    return expr.otherwise(value)


def rename_substrings(value, rule_list) -> Column:
    """Apply each rule in order, replacing all occurrences of the variant inside the text."""
    return reduce(lambda acc, rule: F.replace(acc, F.lit(rule[0]), F.lit(rule[1])), rule_list, col(value))


def squash_whitespace(text) -> Column:
    """Every run of Unicode white space (no-break space included) becomes one space; ends are trimmed."""
    squashed = F.regexp_replace(col(text), r"(?U)\s+", " ")
    return F.regexp_replace(squashed, r"^ | $", "")


def drop_tokens(text, words_array) -> Column:
    """Split on every U+0020 space, drop tokens found in `words_array`, join the rest with single spaces."""
    tokens = F.split(col(text), " ", -1)
    kept = F.filter(tokens, lambda t: ~F.coalesce(F.array_contains(words_array, t), F.lit(False)))
    return F.array_join(kept, " ")


def utc_date(timestamp) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(timestamp)) / 86400).cast("int"))


def utc_month(timestamp) -> Column:
    """The first day of the UTC month of a timestamp."""
    return F.trunc(utc_date(timestamp), "month")


def utc_instant(text: str) -> Column:
    """A timestamp literal for 'YYYY-MM-DD HH:MM:SS' read as UTC, whatever the session time zone."""
    import datetime as dt

    value = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


def null_safe_equal(left_cols, right_cols) -> Column:
    return reduce(lambda a, b: a & b, [l.eqNullSafe(r) for l, r in zip(left_cols, right_cols)])
