"""Common lines, quality rules and fingerprints against plain Python on small texts made up for the tests."""

import collections
import re

import pytest
from pyspark.sql import functions as F

from cohortmart.llm import fingerprints
from cohortmart.llm.line_dedup import drop_common_lines
from cohortmart.llm.quality_rules import ablation, passes, rule_ledger
from cohortmart.llm.text import BLANKS

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def test_common_lines_go_and_all_others_stay(spark):
    rows = [(i, f"Shared LINE \n own {i}\n\n\tshared line") for i in range(3)]
    rows += [(7, None), (8, ""), (9, "\n"), (10, "É shared"), (11, "é shared"), (None, "shared line"), (3, "own 3\nown 3\nown 3")]
    got = {r.doc_id: r for r in drop_common_lines(spark.createDataFrame(rows, SCHEMA), min_documents=3).collect()}
    found = collections.Counter(k for _, t in rows for k in {key(x) for x in (t or "").split("\n")} if k)
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if found[key(x)] < 3]
        assert (got[i].n_lines, got[i].n_dropped) == (len(lines), len(lines) - len(kept))
        assert (got[i].text or "") == "\n".join(kept)
    assert got[7].text is None


def test_common_lines_keep_clashing_columns_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a\nb", 5, "x")] * 2 + [(1, "b\na\na", 5, "y")], SCHEMA + ", n_lines int, long string")
    got = drop_common_lines(docs, min_documents=3).collect()
    assert sorted((r.text, r.n_lines, r.n_dropped, r.long) for r in got) == [("", 2, 2, "x"), ("", 2, 2, "x"), ("", 3, 3, "y")]
    assert drop_common_lines(docs.limit(0)).count() == 0


def repeated_words(words):
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = collections.Counter(windows)
    return len({i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(8)})


@pytest.mark.parametrize("text", [
    None, "", " \n\x0b ", "one", "a b c d e f g h", "a b c d e f g h a b c d e f g h", "x " * 40,
    "# & 1 < 2 > $%|*", "line\nline \nline\n\n", " ".join(str(i % 11) for i in range(60)), "ÀÉ Ü ß x",
    "q " + " ".join("abcdefghijk") + " r " + " ".join("abcdefghijk")])
def test_measurements(spark, text):
    row = rule_ledger(spark.createDataFrame([(1, text)], SCHEMA)).first()
    plain = text or ""
    words, lines = WORD.findall(plain), [x for x in plain.split("\n") if WORD.search(x)]
    assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
    assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", plain))
    assert row.n_dup_lines == len(lines) - len(set(lines))
    assert row.n_repeat_words == repeated_words(words)
    assert (row.failed_rules & 1 == 1) == (len(words) < 20)


def test_policies_and_ablation_read_the_ledger(spark):
    good = " ".join(f"word{i}" for i in range(30))
    ledger = rule_ledger(spark.createDataFrame([(1, good), (2, "short"), (3, good + " ####"), (4, "# # #")], SCHEMA))
    assert [r.doc_id for r in ledger.where(passes("prose")).collect()] == [1]
    assert [r.doc_id for r in ledger.where(passes("length_and_repetition")).orderBy("doc_id").collect()] == [1, 3]
    report = {r.rule: (r.n_failed, r.n_failed_alone) for r in ablation(ledger, "prose").collect()}
    assert report["too_few_words"] == (2, 1) and report["many_symbols"] == (2, 1)


def test_sketches_recover_the_exact_difference(spark):
    def text(*parts):
        return "\n".join(f"paragraph {i}" for part in parts for i in part)

    pairs = [(text(range(9)), text(range(3, 12))), (text(range(5)), text(range(5))), ("", None), ("", "x"),
             (text(range(400)), text(range(100, 500))), (text(range(300)), text(range(9000, 9100))), (text(range(2000)), "x")]
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "id int, a string, b string")
    rows = rows.select("id", *[fingerprints.sentence_digests(F.col(c)).alias(c) for c in "ab"])
    rows = rows.withColumns({f"{c}_sketch": fingerprints.sketch(F.col(c)) for c in "ab"})
    got = fingerprints.with_difference(rows, "a", "b", "d").withColumn("near", fingerprints.likeness(F.col("d"), F.col("a"), F.col("b")))
    for r in got.collect():
        assert set(r.d.only_left) == set(r.a) - set(r.b) and set(r.d.only_right) == set(r.b) - set(r.a)
        both = set(r.a) | set(r.b)
        assert r.near == pytest.approx(len(set(r.a) & set(r.b)) / len(both) if both else 1)


def test_fingerprints_see_what_long_lines_share(spark):
    same = "One sentence stays. So does this! "
    rows = spark.createDataFrame([(same + "Old end.", same + "New end."), ("甲在。乙在！丙", "甲在。乙在！丁")], "a string, b string")
    rows = rows.select(*[fingerprints.sentence_digests(F.col(c)).alias(c) for c in "ab"])
    assert [(len(r.a), len(set(r.a) & set(r.b))) for r in rows.collect()] == [(3, 2), (3, 2)]
