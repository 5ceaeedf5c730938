"""Neighbouring documents and the likeness of edited texts. All texts are made up for the tests."""

from pyspark.sql import functions as F

from cohortmart.llm import jobs, neighbours
from cohortmart.llm.fingerprints import sentence_digests


def test_each_row_gets_the_next_smaller_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "RUN", 7)  # several runs
    ids = [i * i % 1009 * 10**12 for i in range(1, 300)]
    rows = spark.createDataFrame([(i, f"t{i}", 0) for i in set(ids)], "doc_id long, text string, _next int")
    got = {r.doc_id: r.next_text for r in neighbours.with_next(rows.drop("_next"), ["text"]).collect()}
    down = sorted(set(ids), reverse=True)
    assert got == {i: f"t{j}" for i, j in zip(down, down[1:] + down[:1])}
    one = neighbours.with_next(rows.drop("_next").limit(1), ["text"]).first()
    assert one.next_text == one.text and neighbours.with_next(rows.drop("_next").limit(0), ["text"]).count() == 0


def test_likeness_is_the_share_of_common_sentences(spark):
    def text(low, high):
        return " ".join(f"Sentence number {i}." for i in range(low, high))

    cases = [("", "", 1.0), (text(0, 10), text(0, 10), 1.0), (text(0, 10), text(5, 10), 0.5), (text(0, 5), text(5, 9), 0.0),
             (text(0, 400), text(100, 400), 0.75), (text(0, 9_000), text(8_999, 18_000), 1 / 18_000), ("", text(0, 3), 0.0)]
    rows = spark.createDataFrame([(i, a, b) for i, (a, b, _) in enumerate(cases)] * 2, "doc_id long, text string, edited_text string")
    versions = rows.withColumns({"own": sentence_digests(F.col("text")), "next_own": sentence_digests(F.col("edited_text"))})
    found = jobs.fingerprint_pairs(versions).collect()
    assert len(found) == 2 * len(cases)
    for r in found:
        assert abs(r.near_edited - cases[r.doc_id][2]) < 1e-9 and r.near_next == r.near_edited
        assert (r.fingerprint == r.edited_fingerprint) == (r.near_edited == 1)
