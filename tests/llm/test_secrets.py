import random
import re

from wavespark.llm import secrets


def plain_spans(text, rules):
    """Every leftmost match that doesn't overlap an earlier one, kept if its group is long enough."""
    found = []
    for i, rule in enumerate(rules):
        found += [(m.start(), i, m.end()) for m in re.finditer(rule.pattern, text or "") if len(m[rule.group]) >= rule.least]
    return sorted(found)


def made_up_texts():
    """Texts with made-up credentials, for this test only."""
    rng = random.Random(6)
    parts = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", "=", ":", " = ", '"', "'", " ", "😀", "é", "\n", "abcdefgh12", "short", "token=api_key:abcdefgh12"]
    parts += ["AKIAABCDEFGH1234", "AKIA", "AKIAAKIA", "0123456789abcdef" * 2, "0123456789abcdef" * 3, "ghp_" + "a1B2" * 9, "xoxb-123456789012", "-----BEGIN RSA PRIVATE KEY-----"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(600)]


def test_spans_agree_with_trying_every_rule_on_every_text(spark):
    texts = made_up_texts()
    rules = secrets.BASE_RULES + secrets.MORE_RULES
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.find_secrets(docs).collect()}
    assert found == {i: plain_spans(t, rules) for i, t in enumerate(texts)}
    assert {r for spans in found.values() for _, r, _ in spans} == set(range(len(rules)))


def test_trigram_queries():
    query = secrets.trigram_query
    assert query("AKIA[A-Z0-9]+") == {frozenset({"aki", "kia"})}
    assert query("(?i:api_?key)x*") == {frozenset({"api", "pik", "ike", "key"}), frozenset({"api", "pi_", "i_k", "_ke", "key"})}
    assert query("(abc|xabcd)e") == {frozenset({"abc", "bce"}), frozenset({"xab", "abc", "bcd", "cde"})}
    assert query("ab?c[0-9]d") == query("[0-9a-f]{32,}") == query("(abc|x)") == query("(abcd)?") == set()
    assert query("q(abcd)+r") == {frozenset({"qab", "abc", "bcd"})}


def test_every_match_satisfies_the_query():
    rng = random.Random(7)
    for text in made_up_texts():
        for rule in secrets.BASE_RULES + secrets.MORE_RULES:
            query = secrets.trigram_query(rule.pattern)
            if query and re.search(rule.pattern, text):
                assert any(all(t in text.lower() for t in way) for way in query)


def test_odd_rows(odd_docs, no_docs):
    rows = secrets.find_secrets(odd_docs.withColumnRenamed("row", "secrets"))
    assert sorted(rows.columns) == sorted(odd_docs.withColumnRenamed("row", "secrets").columns)
    assert rows.count() == odd_docs.count()
    assert all(r.secrets == [] for r in rows.collect())
    assert secrets.find_secrets(no_docs).count() == 0
