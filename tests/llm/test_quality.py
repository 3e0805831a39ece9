import random
from collections import Counter

import pytest
from samples import SPACED, corpus, frame

from ingestkit.llm import quality


def measures(text):
    text = text or ""
    words = SPACED.findall(text)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if SPACED.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_measures_and_fixed_rules_match_a_plain_count(spark):
    rows = corpus(1) + [(1000, "a#b <c> " * 9, None), (None, "w " * 25, "host0")]
    got = quality.judge_documents(frame(spark, rows)).select("doc_id", "quality.*", "n_words").collect()
    assert len(got) == len(rows)
    want = {i: measures(text) for i, text, _ in rows}
    for r in got:
        m = want[r.doc_id]
        assert tuple(r[1:6]) == m, r
        assert r.base_failed == (m[0] < 20 or 100 * m[4] > 30 * m[0])
        assert not (r.base_failed and r.kept)


def test_documents_made_of_frequent_lines_are_rejected(spark):
    own = lambda i: " ".join(f"word{i}x{k}" for k in range(30))
    notice = "accept all cookies on this site before you go on reading " * 12
    rows = [(i, f"{own(i)}\n{notice if i < 40 else ''}", "a") for i in range(100)]
    rows += [(200, f"{notice}\nmore words here", "a"), (201, f"{notice}\nmore words here", "b")]
    rows += [(300 + i, own(999), "a") for i in range(60)]  # copies of one text are one document
    judged = quality.judge_documents(frame(spark, rows), rules=quality.QualityRules(most_repeated_percent=100))
    assert {r.doc_id for r in judged.where("not quality.kept").collect()} == {i for i in range(40)} | {200}
    cleaned = {r.doc_id: r.text for r in quality.without_frequent_lines(judged).collect()}
    assert cleaned[0] == own(0) and cleaned[50] == own(50) + "\n" and cleaned[200] == "more words here"


def test_lines_are_frequent_in_small_and_large_hosts_but_not_by_near_copies(spark):
    own = lambda i: " ".join(f"word{i}x{k}" for k in range(30))
    rows = [(i, f"{own(i)}\n{'read our notice' if i < 4 else ''}", "small") for i in range(20)]
    rows += [(100 + i, f"{own(100 + i)}\n{'read our notice' if i < 30 else ''}", "large") for i in range(1000)]
    lines = [own(5000 + k) for k in range(5)]
    for i in range(60):  # one good text, each time with another word changed
        words = lines[i % 5].split()
        words[i // 5] = "changed"
        rows.append((2000 + i, "\n".join([*lines[:i % 5], " ".join(words), *lines[i % 5 + 1:]]), "small"))
    found = quality.frequent_lines(frame(spark, rows)).collect()
    assert sorted(r.host for r in found) == ["large", "small"] and len({r.line for r in found}) == 1
    assert quality.judge_documents(frame(spark, rows)).where("doc_id >= 2000 AND NOT quality.kept").count() == 0


@pytest.mark.parametrize("pages,holders", [(50, 50), (1000, 100), (300, 30), (20, 10)])
def test_a_notice_longer_than_the_page_is_found(spark, pages, holders):
    notice = " ".join(f"notice{k}" for k in range(150))
    own = lambda i: " ".join(f"word{i}x{k}" for k in range(40))
    rows = [(i, f"{notice}\n{own(i)}" if i < holders else own(i), None) for i in range(pages)]
    judged = quality.judge_documents(frame(spark, rows))
    assert {r.doc_id for r in judged.where("NOT quality.kept").collect()} == set(range(holders))


def test_frequent_lines_match_a_plain_count(spark):
    rnd = random.Random(2)
    lines = [" ".join(f"line{i}w{k}" for k in range(rnd.randint(1, 12))) for i in range(40)]
    rows = []
    for i in range(300):  # each text has a line of its own, so each counts
        own = [f"own{i} text{i} of{i} page{i} number{i}", *(rnd.choice(lines[:rnd.choice([2, 8, 40])]).upper() for _ in range(3))]
        rows.append((i, "\n".join(own), f"host{i % 7 if i < 200 else 9}"))
    hosts = {h: [set(t.lower().split("\n")) for _, t, own in rows if own == h] for _, _, h in rows}
    want = sum(n >= max(3, 0.1 * len(texts)) for texts in hosts.values() for n in Counter(x for t in texts for x in t).values())
    found = quality.frequent_lines(frame(spark, rows * 2), rules=quality.QualityRules(frequent_share=0.1)).collect()
    assert len(found) == len(set(found)) == want > 20


def test_repeated_frequent_lines_count_each_time(spark):
    own = lambda i: "\n".join(f"news{i}x{k}\nread  more about this" for k in range(30))
    rows = [(i, own(i), "a") for i in range(10)] + [(0, own(0), "a")]
    got = quality.judge_documents(frame(spark, rows), rules=quality.QualityRules(most_repeated_percent=100)).collect()
    assert len(got) == 11
    assert {(r.quality.frequent_chars, len(r.quality.frequent), r.quality.kept) for r in got} == {(30 * len("read more about this"), 1, False)}


def test_empty_table(spark):
    assert quality.judge_documents(frame(spark, corpus(1)).limit(0)).count() == 0


def test_columns_with_the_names_of_helpers_stay(spark):
    docs = spark.createDataFrame([(1, "a few words", "x", 5, 6, 7)], "doc_id long, text string, source string, _hit long, measures long, _words long")
    judged = quality.judge_documents(docs)
    assert judged.columns == [*docs.columns, "quality"]
    r = judged.first()
    assert (r.doc_id, r.text, r._hit, r.measures, r._words, r.quality.n_words) == (1, "a few words", 5, 6, 7, 3)
