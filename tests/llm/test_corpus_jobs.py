"""Tokens, packing, mixing, archives, chat, the n-gram join and the classifier against brute force.

All texts, pages and chat turns are made up for the tests.
"""

import itertools
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cohortmart.llm import chat, jobs, mixing, quality_classifier, warc
from cohortmart.llm.components import connected_components
from cohortmart.llm.mixing import mix, source_targets
from cohortmart.llm.ngram_join import similar_documents
from cohortmart.llm.packing import cut_documents, pack
from cohortmart.llm.tokens import count_tokens

SCHEMA = "doc_id long, text string"
TEXTS = [None, "", "Hello  world\n\n x", "<|endoftext|> a<|endoftext|>", "don't I'LL 12３   é\x1c", "word " * 3000, "中文 ab", "a" * 500]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}


def test_token_counts_equal_the_tokenizers(spark, vocabulary, ids):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), SCHEMA)
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs, vocabulary).collect()} == {i: len(x) for i, x in ids.items()}


def test_pieces_hold_all_tokens_and_fill_sequences_without_gaps(spark, vocabulary, ids):
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(2, TEXTS[2])], SCHEMA)
    rows = pack(cut_documents(docs, vocabulary, 1024, 2), 1024).collect()
    for r in rows:
        whole = ids[r.doc_id] + [2]
        part = whole[r.start:r.start + r.length]
        assert len(part) == r.length and r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))
    assert sum(r.length for r in rows) == sum(len(x) + 1 for x in ids.values()) + len(ids[2]) + 1
    for _, places in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for r in places:
            assert r.offset == end
            end += r.length
        assert end <= 1024
    assert len({r.sequence_id for r in rows}) == -(-sum(r.length for r in rows) // 1024)


@pytest.mark.parametrize("lengths", ["600", "1 + pmod(xxhash64(id), 1024)", "if(id % 7 = 0, 1000, 100)"])
def test_packing_ends_when_many_sequences_stay_open(spark, lengths):
    pieces = spark.range(40_001).select("id", F.expr(lengths).alias("length"))
    rows = pack(pieces, 1024).groupBy("sequence_id").agg(
        F.sum("length").alias("fill"), F.max(F.col("offset") + F.col("length")).alias("end"), F.count("*").alias("n")).collect()
    assert sum(r.n for r in rows) == 40_001 and all(r.fill == r.end <= 1024 for r in rows)
    low = sorted(r.fill for r in rows)[:2]
    assert sum(low) > 1024  # no two sequences would fit into one


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, "abc"[i % 3 if i % 5 else 0], 1 + i * 7 % 90) for i in range(900)] + [(None, None, 5), (1, "b", 0), (1, "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, (5, 2, 1), 1.5, 2)
    total = docs.agg(F.sum("size")).first()[0]
    assert targets.agg(F.sum("target")).first()[0] == pytest.approx(1.5 * total)
    assert targets.where("target > 2 * source_size + 1e-6").count() == 0
    mixed = mix(docs, targets)
    for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 1
    first = sorted(map(str, mixed.collect()))
    assert len(first) == len(rows) and mixed.where("taken > 2 * size").count() == 0
    assert first == sorted(map(str, mix(docs.repartition(5), targets).collect()))


def test_mix_ends_with_more_sources_than_a_task_takes_documents(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 4)
    rows = [(i, None if i % 9 == 0 else f"site{i % 9}", 3 + i * 7 % 90) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    mixed = mix(docs, source_targets(sizes, (5, 2, 1), 1.5, 2.5)).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(200))
    for source in {r.source for r in mixed}:
        mine = [r for r in mixed if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 1 and sum(r.part > 0 for r in mine) <= 1


def test_archives_give_back_every_page(spark, scratch_dir):
    long = "é" * 600
    pages = [(1, "http://a/", long), (3, "http://b/ x\n", long), (2, None, long), (4, "c", None), (5, "d", "short"), (6, "e", "short"), (7, "f", "\r\n\r\n")]
    n = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch_dir, "2020-01-01T00:00:00Z")
    got = {r.record_id: r for r in warc.read_archives(spark, scratch_dir).collect()}
    assert n == len(pages) == len(got)
    for i, _, html in pages:
        r, revisit = got[f"<urn:page:{i}>"], i in (1, 2)
        assert r.record_type == ("revisit" if revisit else "response")
        assert r.refers_to == ("<urn:page:3>" if revisit else None) and r.payload_bytes == len((html or "").encode())
        assert r.payload is None if revisit else bytes(r.payload).decode() == (html or "")


def test_reader_takes_any_chunks_and_refuses_damage():
    record = warc.page_record("1", "u", b"payload", "f07e5a815613c5abeddc4b682247a4c42d8a95df", None, "d")
    with pytest.raises(ValueError):
        list(warc.records(iter([warc._member(record.replace(b"payload", b"damaged"))])))
    packed = warc._member(record.replace(b"WARC-Type: response", b"WARC-Type: metadata")) * 3
    for size in (1, 7, 10_000):
        chunks = [packed[i:i + size] for i in range(0, len(packed), size)]
        assert [r.http_parts()[1] for r in warc.records(iter(chunks))] == [b"payload"] * 3
    with pytest.raises(ValueError):
        list(warc.records(iter([packed[:-20]])))


def test_chat_texts_come_back_whatever_they_hold(spark):
    odd = ["<|end|>", "<\\|end|>", "<", "|", "<|user|>x<|end|>", "", None, "\\", "|>", "<\\\\|"]
    turns = [(c, t, ("user", "assistant", "a|>b", None)[t % 4], odd[(c + t) % len(odd)]) for c in range(10) for t in range(6)]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    rows = chat.format_conversations(frame.withColumn("parts", chat.text_part(F.col("text")))).collect()
    for r in rows:
        mine = [(role or "", text or "") for c, _, role, text in turns if c == r.conv_id]
        assert chat.parse(r.formatted) == mine
        assert chat.learned_text(r.formatted, r.loss_spans) == "".join(text for role, text in mine if role == "assistant")


def test_attachments_become_placeholders():
    formatter = chat.Formatter(count=len)
    parts = [{"kind": "text", "text": "see <"}, {"kind": "text", "text": "|this"},
             {"kind": "image", "ref": "cat.png", "n_tokens": 64}, {"kind": "audio", "ref": "b.wav", "n_tokens": 10}]
    formatter.visit_turn(0, "user", parts)
    text = "".join(formatter.pieces)
    assert text == "<|user|>see <\\|this<|image|><|audio|><|end|>"
    assert [(a["ref"], text[a["start"]:].split("|>")[0]) for a in formatter.attachments] == [("cat.png", "<|image"), ("b.wav", "<|audio")]
    assert formatter.n_tokens == len(text) - len("<|image|><|audio|>") + 74


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (1, 50)])
def test_join_finds_every_link(spark, words, percent):
    rng = random.Random(words)
    base = [[rng.choice("abcdefgh") * rng.randint(1, 6) for _ in range(n)] for n in (3, 12, 40, 200) for _ in range(3)]
    texts = [None, " ", "One two", "one TWO"]
    for b in base:
        for edits in (0, 0, 1, 1, 2, 3, 5, 8):
            t = list(b)
            for _ in range(edits):
                t[rng.randrange(len(t))] = rng.choice("xyz")
            texts.append(" ".join(t))
    found = {}
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        found[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    links = {i: {j for j in found if j != i and found[i] and found[j]
                 and 100 * len(found[i] & found[j]) >= percent * len(found[i] | found[j])} for i in found}
    got = similar_documents(spark.createDataFrame(list(enumerate(texts)), SCHEMA), words, percent).collect()
    for r in got:
        reach, queue = {r.doc_id}, [r.doc_id]
        while queue:
            new = links[queue.pop()] - reach
            reach |= new
            queue += new
        assert (r.n_shingles, r.component_id, r.n_links) == (len(found[r.doc_id]), min(reach), len(links[r.doc_id]))
    assert len(got) == len(texts)


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i * 7919 % 1009, (i + 1) * 7919 % 1009) for i in range(1, 300)]
    star = [(5000, 5000 + i) for i in range(1, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    low = min(min(e) for e in chain)
    assert got == {n: low for e in chain for n in e} | {n: 5000 for e in star for n in e}


def test_classifier_on_held_out_documents(spark, data_dir):
    scores = jobs.document_quality_scores(spark, f"{data_dir}/sf0.01")
    labels = jobs.read(spark, f"{data_dir}/sf0.01", "labels").select("doc_id", "quality")
    right = scores.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.93 and scores.where("score is null or score not between 0 and 1").count() == 0


def test_classifier_without_labels_gives_one_score(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "a", 1), (2, "a", None)], SCHEMA + ", quality int")
    for labelled in (docs, docs.limit(0)):
        got = quality_classifier.score(docs, quality_classifier.train(docs, labelled)).collect()
        assert len({r.score for r in got}) == 1 and 0 < got[0].score < 1


def test_pipeline_on_tables_with_nulls_and_repeats(spark, data_dir):
    rows = corpus_pipeline.run(spark, f"{data_dir}/odd")
    assert rows.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0
    assert rows.count() > 500
