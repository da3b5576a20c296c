"""Category recoding driven by a rule table (field, mode, seq, pattern, replacement).

Rule tables are configuration: small and bounded. They are read once at plan
time and compiled into literal expressions, so the
recode runs as plain codegen'd expressions with no join and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def load_rules(rules: DataFrame, field: str, mode: str) -> list[tuple[str, str]]:
    """(pattern, replacement) pairs of one field and mode, in `seq` order."""
    rows = (
        rules.where((F.col("field") == field) & (F.col("mode") == mode))
        .select("seq", "rule_id", "pattern", "replacement")
        .orderBy("seq", "rule_id")
        .collect()
    )
    return [(r["pattern"], r["replacement"]) for r in rows]


def whole_value_recode(c: Column | str, rules: list[tuple[str, str]]) -> Column:
    """Replace a value that equals a rule's pattern exactly; the first rule in order wins."""
    c = F.col(c) if isinstance(c, str) else c
    if not rules:
        return c
    mapping: dict[str, str] = {}
    for pattern, replacement in rules:
        mapping.setdefault(pattern, replacement)
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)


def _literal_replacement(text: str) -> str:
    # regexp_replace treats '\' and '$' in the replacement as special.
    return text.replace("\\", "\\\\").replace("$", "\\$")


def regex_recode(c: Column | str, rules: list[tuple[str, str]]) -> Column:
    """Apply each rule in order as a case-sensitive regex, replacing every match."""
    c = F.col(c) if isinstance(c, str) else c
    for pattern, replacement in rules:
        c = F.regexp_replace(c, F.lit(pattern), F.lit(_literal_replacement(replacement)))
    return c
