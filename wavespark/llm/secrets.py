"""Find secrets in texts: a trigram inverted index picks the texts that a rule could match, then the rule verifies.

Each rule is a regular expression. From it follows a Boolean query over
trigrams: every text that matches contains all trigrams of at least one of the
query's alternatives. The index lists, for each trigram that any query asks
for, the texts that contain it. Intersecting those lists leaves few candidates
for the expensive expressions. A rule without mandatory trigrams is tried on
every text.

Texts are indexed by a hash, so copies are listed together; a clash of hashes only
adds a candidate. Copies of one text are dealt into parts by their id, and each part
has its own entry, so that a text that occurs very often spreads over many tasks. Spans are half-open and count code points.

Defined cases: a NULL text has no spans. Rows are never merged or dropped,
whatever their ids. Extra columns pass through; columns named like a result
column are replaced.
"""

from __future__ import annotations

from itertools import product
from re import _constants as parts
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavespark.llm.groups import part


class Rule(NamedTuple):
    """Matches of `pattern` count if their group `group` has `least` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    # A run of hex digits is matched as a whole or not at all, so its length can be asked for at once.
    Rule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
#: A part of an expression with more alternatives than this counts as unknown text.
MOST_WAYS = 64


def _ways(tree) -> list[str] | None:
    """Every text that a parsed expression can match, with NUL for an unknown stretch; None if there are too many."""
    steps = []
    for op, value in tree:
        if op is parts.LITERAL:
            ways = [chr(value).lower()]
        elif op is parts.IN and all(o is parts.LITERAL for o, _ in value):
            ways = [chr(v).lower() for _, v in value]
        elif op is parts.BRANCH:
            inner = [_ways(branch) for branch in value[1]]
            ways = None if None in inner else [w for found in inner for w in found]
        elif op is parts.SUBPATTERN:
            ways = _ways(value[3])
        elif op is parts.MAX_REPEAT and value[0] == 0:
            found = _ways(value[2]) if value[1] == 1 else None
            ways = ["", *(found or ["\0"])]
        elif op is parts.MAX_REPEAT:
            found = _ways(value[2])
            ways = found if found and value[0] == value[1] == 1 else [f"{w}\0" for w in found or [""]]
        else:
            ways = None
        steps.append(ways or ["\0"])
    size = 1
    for ways in steps:
        size *= len(ways)
    return ["".join(w) for w in product(*steps)] if size <= MOST_WAYS else None


def trigram_query(pattern: str) -> set[frozenset[str]]:
    """Alternatives of trigrams that all occur in every match, in lower case; none if nothing is mandatory."""
    runs = [_ways([step]) or ["\0"] for step in parser.parse(pattern)]
    # Join steps from the left as long as that stays small; what can't be joined is unknown text.
    joined = [""]
    for ways in runs:
        joined = [a + b for a in joined for b in ways] if len(joined) * len(ways) <= MOST_WAYS else [f"{a}\0" for a in joined]
    found = {frozenset(run[i : i + 3] for run in way.split("\0") for i in range(len(run) - 2)) for way in joined}
    # An alternative that asks for less than another makes the other superfluous.
    return set() if frozenset() in found else {q for q in found if not any(other < q for other in found)}


def candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(_key, _rules): the rules, by number, that the text with this key could match. `texts` has _key and _text."""
    asked = [(i, j, trigram) for i, rule in enumerate(rules) for j, ways in enumerate(sorted(map(sorted, trigram_query(rule.pattern)))) for trigram in ways]
    trigrams = sorted({t for _, _, t in asked})
    low = F.lower("_text")
    present = F.array_compact(F.array(*[F.when(low.contains(t), F.lit(n)) for n, t in enumerate(trigrams)]))
    index = texts.select("_key", F.explode(present).alias("trigram")).distinct()
    queries = {}
    for i, j, trigram in asked:
        queries.setdefault(trigrams.index(trigram), []).append((i, j))
    needed = {(i, j): sum((i, j) == (a, b) for a, b, _ in asked) for i, j, _ in asked}
    way = "struct<rule:int,way:int,needed:int>"
    asks = F.create_map(*[x for n, ways in queries.items() for x in (F.lit(n), F.array(*[F.struct(F.lit(i), F.lit(j), F.lit(needed[i, j])) for i, j in ways]).cast(f"array<{way}>"))])
    met = index.select("_key", F.explode(asks[F.col("trigram")]).alias("ask")).groupBy("_key", "ask").count().where("count = ask.needed")
    return met.groupBy("_key").agg(F.collect_set("ask.rule").alias("_rules"))


def _spans(text: Column, rule: Rule, number: int) -> Column:
    """Array of (start, rule, end) of a rule's matches: positions add up from the matches and what lies between them."""
    pattern = F.lit(rule.pattern)
    between = F.split(text, rule.pattern, -1)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    lengths = F.zip_with(
        F.slice(between, 1, F.size(matches)),
        F.zip_with(matches, F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda m, g: F.struct(F.length(m).alias("all"), F.length(g).alias("group"))),
        lambda gap, m: F.struct(F.length(gap).alias("gap"), m["all"].alias("all"), m["group"].alias("group")),
    )
    none = F.array().cast("array<struct<start:int,rule:int,end:int>>")

    def add(so_far: Column, m: Column) -> Column:
        start = so_far["at"] + m["gap"]
        span = F.array(F.struct(start.alias("start"), F.lit(number).alias("rule"), (start + m["all"]).alias("end")))
        return F.struct((start + m["all"]).alias("at"), F.when(m["group"] >= rule.least, F.concat(so_far["found"], span)).otherwise(so_far["found"]).alias("found"))

    return F.aggregate(lengths, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda done: done["found"])


def find_secrets(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, id_col: str = "doc_id") -> DataFrame:
    """The input with `secrets`: an array of (start, rule, end), by start, then rule; rules count from 0 as given."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("secrets", text_col)])
    keyed = docs.select(others.alias("_row"), text.alias("_text"), F.xxhash64(text, part(id_col)).alias("_key"))
    found = keyed.join(candidates(keyed.select("_key", "_text"), rules), "_key", "left")
    none = F.array().cast("array<struct<start:int,rule:int,end:int>>")
    spans = []
    for i, rule in enumerate(rules):
        possible = F.array_contains("_rules", i) if trigram_query(rule.pattern) else F.lit(True)
        spans.append(F.when(possible & F.col("_text").rlike(rule.pattern), _spans(F.col("_text"), rule, i)).otherwise(none))
    return found.select("_row.*", F.col("_text").alias(text_col), F.array_sort(F.concat(*spans)).alias("secrets"))


def describe(spans: Column, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rule"]), s["start"], s["end"])), ",")
