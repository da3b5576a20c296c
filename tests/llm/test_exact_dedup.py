import hashlib
import re
from collections import defaultdict

from wavespark.llm import exact_dedup


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_marks_agree_with_comparing_every_text(odd_docs):
    groups = defaultdict(list)
    for r in odd_docs.collect():
        groups[plain(r.text)].append(r.doc_id)
    expected = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        sha = hashlib.sha256(text.encode()).hexdigest()
        expected += [(i, keep, len(ids), i == keep, sha) for i in ids]
    found = [tuple(r) for r in exact_dedup.mark_duplicates(odd_docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_texts_that_share_length_and_beginning_stay_apart(spark):
    head = "x" * exact_dedup.HEAD_CHARS
    docs = spark.createDataFrame([(1, head + "a"), (2, head + "b"), (3, head + "a")], "doc_id long, text string")
    assert {(r.doc_id, r.keep_id) for r in exact_dedup.mark_duplicates(docs).collect()} == {(1, 1), (2, 2), (3, 1)}


def test_one_whole_row_of_each_text_stays(odd_docs):
    kept = exact_dedup.drop_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    rows = kept.collect()
    assert len({plain(r.text) for r in rows}) == len(rows)
    assert {plain(r.text) for r in rows} == {plain(r.text) for r in odd_docs.collect()}
    assert {r.doc_id: r.keep_id for r in rows}[1] == "k"
    assert sorted(r.doc_id for r in rows) == [1, 3, 5, 6, 8, 8, 9]


def test_empty_table(no_docs):
    assert exact_dedup.mark_duplicates(no_docs).count() == 0
    assert exact_dedup.drop_duplicates(no_docs).count() == 0
