"""Duplicate removal against brute force over small made-up texts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

from starmart.llm.components import connected_components
from starmart.llm.exact_dedup import content_sort_dedup
from starmart.llm.line_templates import drop_recurring_lines
from starmart.llm.repeated_passages import remove_repeated_passages
from starmart.llm.similarity_join import similar_documents

GAP = re.compile(r"[\x20\x09-\x0D]+")


def test_exact_dedup_matches_grouping(docs, texts):
    groups = defaultdict(list)
    for doc_id, text, *_ in texts:
        groups[text or ""].append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        for k, doc_id in enumerate(sorted(ids, reverse=True)):
            expected[doc_id, max(ids), len(ids), k == 0, sha256(text.encode()).hexdigest()] += 1
    for partitions in (1, 40):      # with 40, every repeated text is cut into slices
        assert Counter(map(tuple, content_sort_dedup(docs, partitions).collect())) == expected


def _brute_components(texts: list[tuple]) -> dict:
    sets, root = {}, {}
    for doc_id, text, *_ in texts:
        words = [w for w in GAP.split(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        sets[doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4)) if words}
        root[doc_id] = doc_id
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(s), root[i]) for i, s in sets.items()}


def test_similar_documents_match_all_pairs(docs, texts):
    found = similar_documents(docs).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _brute_components(texts)


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(1, 41)} | {
        (i, 100) for i in range(101, 130)}


def test_repeated_passages_match_byte_by_byte_search(docs, texts):
    seen, expected = set(), {}
    for doc_id, text, *_ in sorted(set(texts), key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(data[p:p + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        expected[doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), kept)
    found = remove_repeated_passages(docs).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected
    assert all(r.kept_sha256 == sha256(r.kept).hexdigest() for r in found)


def test_recurring_lines_stay_in_the_first_document(spark, docs):
    found = {r.doc_id: r for r in drop_recurring_lines(docs).collect()}
    assert found[13].text.startswith("All rights reserved here.")
    assert not any("rights" in found[i].text for i in (14, 15))
    assert found[16].text is None and found[7].dropped_lines == 0
    assert drop_recurring_lines(docs).columns == [*docs.columns, "dropped_lines"]
    lines = [(i, f"Order {i} was sent to the north gate at {i}:30\nbody text number {'abcd'[i]} only")
             for i in range(4)]
    fields = drop_recurring_lines(spark.createDataFrame(lines, "doc_id bigint, text string"))
    assert {r.doc_id: r.text for r in fields.collect()} == {0: lines[0][1]} | {
        i: f"body text number {'abcd'[i]} only" for i in (1, 2, 3)}


def test_line_shared_by_two_documents_stays_in_one(spark):
    passage = " ".join(f"{a}{b}" for a in "bcdfghkl" for b in ("an", "er", "is", "ot", "um", "y", "el"))
    rows = [(1, f"first story\n{passage}"), (2, f"{passage}\nsecond story"), (3, "third story")]
    found = drop_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {
        1: rows[0][1], 2: "second story", 3: "third story"}


def test_lines_with_equal_beginnings_form_several_templates(spark):
    names = ["Alba", "Brno", "Cork", "Dover"]
    families = ["Read more about the old harbour of {} and its many boats",
                "Read more about how people from {} bake their bread every morning"]
    rows = [(10 * k + i, f"{line.format(name)}\n{name} {k}")
            for k, line in enumerate(families) for i, name in enumerate(names)]
    found = drop_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id for r in found.where("dropped_lines = 0").collect()} == {0, 10}


def test_empty_tables_give_empty_results(docs):
    empty = docs.limit(0)
    for operator in (content_sort_dedup, similar_documents, remove_repeated_passages,
                     drop_recurring_lines):
        assert operator(empty).count() == 0
