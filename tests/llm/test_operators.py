"""The corpus operators on a few odd documents, against brute force and the tokenizers' own results.

All texts are made up for the tests.
"""

import gzip
import io
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from urbanpulse.llm import (cross_entropy, hashing, imatch, near_duplicates, packing, pieces, quality_neighbours, quality_rules,
                            repeated_strings, token_counts, warc)
from urbanpulse.session import session_conf

SCHEMA = "doc_id bigint, text string, lang string, word string, ids string, n int"
rng = random.Random(5)
WORDS = ["".join(rng.choices("aeioustrnl", k=rng.randint(2, 9))) for _ in range(400)]


def prose(n):
    return " ".join(rng.choices(WORDS, k=n))


BASE = prose(300)
EDITED = BASE.replace(BASE.split()[150], "changed", 1)
PASSAGE = prose(60)
TEXTS = [None, "", " ", "one", BASE, BASE, EDITED, prose(80) + "\n" + PASSAGE + "\n" + prose(40), PASSAGE + " " + prose(90),
         "  two  spaces and\ttabs ▁ marks <|endoftext|> café \U0001f600 \x1c end ", "x" * 900, prose(2500)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "clash", "clash", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def file(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_token_counts_equal_those_of_whole_texts(docs, empty):
    from tokenizers import Tokenizer

    definition = file("byte_bpe_50k.json").read_text("utf-8")
    whole = Tokenizer.from_str(definition)
    for chunk, overlap in ((32_768, 1_024), (300, 40)):
        found = by_id(token_counts.count_tokens(docs, definition, chunk, overlap))
        assert len(found) == len(TEXTS) + 1
        for i, text in enumerate(TEXTS):
            assert found[i].n_tokens == len(whole.encode(text or "", add_special_tokens=False).ids), i
    assert token_counts.count_tokens(empty, definition).count() == 0


def test_packing_places_every_id_once(docs, empty):
    from tokenizers import Tokenizer

    definition = file("word_bpe_49k.json").read_text("utf-8")
    whole = Tokenizer.from_str(definition)
    pieces_found = packing.pack(docs, definition, length=64, by_word=True).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((p for p in pieces_found if p.doc_id == i), key=lambda p: p.start)
        ids = [x for p in own for x in np.frombuffer(p.ids, "<u4").tolist()]
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [1], i
    filled = Counter()
    for p in sorted(pieces_found, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert all(filled[s] == 64 for s in range(max(filled)))
    assert packing.pack(empty, definition, by_word=True).count() == 0


def test_pieces_equal_the_librarys(docs, empty):
    from sentencepiece import SentencePieceProcessor

    model = file("piece_bpe_32k.model").read_bytes()
    whole = SentencePieceProcessor(model_proto=model)
    found = by_id(pieces.encode_pieces(docs, model))
    for i, text in enumerate(TEXTS):
        ids = whole.encode(text or "") + [whole.eos_id()]
        assert found[i].ids == ids and found[i].decoded == whole.decode(ids), i
    assert pieces.encode_pieces(empty, model).count() == 0


def test_repeated_strings_against_brute_force(docs, empty):
    length = 40
    raws = {i: (t or "").encode() for i, t in enumerate(TEXTS)}
    seen = Counter(r[p:p + length] for r in [*raws.values(), b"no id"] for p in range(len(r) - length + 1))
    found = by_id(repeated_strings.remove_repeats(docs, length=length, gram=12))
    for i, raw in raws.items():
        gone = {q for p in range(len(raw) - length + 1) if seen[raw[p:p + length]] > 1 for q in range(p, p + length)}
        assert bytes(found[i].kept) == bytes(c for q, c in enumerate(raw) if q not in gone), i
        assert found[i].n_spans == sum(q - 1 not in gone for q in gone)
    assert repeated_strings.remove_repeats(empty).count() == 0


@pytest.fixture()
def pairs_in_one_group(spark, monkeypatch):
    """Twelve pairs of near copies, unlike each other, that are all candidates of one another."""
    def one_group(batches):
        for part in batches:
            bands = pa.array([[1]] * part.num_rows, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("same"), bands], ["doc_id", "same", "bands"])

    monkeypatch.setattr(near_duplicates, "_banded", one_group)
    rows = [(2 * pair + edit, " ".join(f"w{pair}x{i}" for i in range(edit, 60))) for pair in range(12) for edit in (0, 1)]
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def test_near_duplicates_lose_no_pair_of_a_large_group(pairs_in_one_group):
    found = near_duplicates.near_duplicates(pairs_in_one_group).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i in range(24)}


def test_pipeline_keeps_one_of_each_pair_in_a_large_group(spark, pairs_in_one_group):
    kept = corpus_pipeline.drop_near_duplicates(spark, pairs_in_one_group, "").collect()
    assert sorted(r.doc_id for r in kept) == list(range(0, 24, 2))


def test_near_duplicates_join_copies_and_edits(docs, empty):
    found = {i: r.class_id for i, r in by_id(near_duplicates.near_duplicates(docs)).items()}
    assert found[4] == found[5] == found[6] == 4
    assert found[0] == found[1] == 0 and found[None] is None
    assert all(found[i] == i for i in (2, 3, 7, 8, 9, 10, 11))
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_separate_edits_of_one_text_are_one_class_and_no_link_is_lost(spark):
    def edited(text, share):
        words = text.split()
        for k in rng.sample(range(len(words)), int(share * len(words))):
            words[k] = "".join(rng.choices("xyzq", k=8))
        return " ".join(words)

    originals = [prose(150), prose(200)]
    texts = [edited(o, rng.choice([0.01, 0.02, 0.03, 0.06])) for o in originals for _ in range(40)] + [prose(150) for _ in range(20)]
    texts += [edited(texts[k], 0.02) for k in range(0, 80, 9)]  # copies of copies
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {i: r.class_id for i, r in by_id(near_duplicates.near_duplicates(df)).items()}
    bags = [near_duplicates.bag(t) for t in texts]
    cores = [near_duplicates.bag(o) for o in originals]
    for i, bag in enumerate(bags):
        assert all(found[i] == found[j] for j in range(i) if near_duplicates.overlap(bag, bags[j]) >= 0.8)
    near = [{found[i] for i, bag in enumerate(bags) if near_duplicates.overlap(bag, c) >= 0.85} for c in cores]
    assert [len(n) for n in near] == [1, 1] and near[0] != near[1]
    assert all(found[i] == i for i in range(80, 100))


def test_the_core_holds_what_most_share():
    bags = [near_duplicates.bag(t) for t in ("a b c d e f", "a b c d e g", "a b c d e a b c d e", "z b c d e f")]
    hashes, weights = near_duplicates.core(bags[:3])
    assert hashes.tolist() == near_duplicates.bag("a b c d e")[0].tolist() and weights.tolist() == [1]
    assert len(near_duplicates.core(bags[1::2])[0]) == 0


def test_signatures_estimate_weighted_similarity():
    pairs = []
    for _ in range(60):
        a = prose(200) + (" " + prose(20)) * 3
        b = a.split()
        for k in rng.sample(range(len(b)), 6):
            b[k] = "other"
        pairs.append((near_duplicates.bag(a), near_duplicates.bag(" ".join(b))))
    left, right = (near_duplicates.signatures([p[i] for p in pairs]) for i in (0, 1))
    exact = np.array([near_duplicates.overlap(*p) for p in pairs])
    assert abs(((left == right).mean(axis=1) - exact).mean()) < 0.02
    assert (near_duplicates.signatures([pairs[3][0]])[0] == left[3]).all()


def test_fingerprints(docs, empty):
    texts = docs.where("doc_id is not null")
    lexicon = imatch.lexicon(docs, min_idf=0.0, max_idf=9.0)
    found = by_id(imatch.fingerprints(texts, lexicon, ["doc_id"]))
    assert len(found) == len(TEXTS) and found[4].fingerprint == found[5].fingerprint
    assert found[0].fingerprint == found[1].fingerprint == imatch.NO_TERM * imatch.SUBSETS

    def near(i, j):
        a, b = F.lit(found[i].fingerprint), F.lit(found[j].fingerprint)
        return docs.sparkSession.range(1).select(imatch.likeness(a, b)).first()[0]
    assert near(4, 5) == 1.0 and near(4, 6) > 0.5 > near(8, 11)
    assert imatch.fingerprints(empty, imatch.lexicon(empty), ["doc_id"]).count() == 0


def test_quality_rules_count_as_a_plain_loop_does(spark, docs, empty):
    def repeated(words):
        runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        return len({i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(5)})

    odd = ["a b c d e a b c d e f", "a a a a a a a", "a b c d e", "a b c d e f\n\n \na b\na b\n", "## 1 $\r\n" * 6]
    more = spark.createDataFrame([(100 + i, t, "en") for i, t in enumerate(odd)], "doc_id bigint, text string, lang string")
    found = by_id(quality_rules.judge(docs.select("doc_id", "text", "lang").unionByName(more)))
    for i, text in [*enumerate(TEXTS), *((100 + i, t) for i, t in enumerate(odd))]:
        words = [w for w in __import__("re").split("[\x20\x09-\x0d]+", text or "") if w]
        assert (found[i].n_words, found[i].n_repeat_words) == (len(words), repeated(words)), i
        assert found[i].word_chars == sum(map(len, words))
    assert not found[0].kept
    assert quality_rules.judge(empty).count() == 0


def test_a_rare_language_is_judged_by_its_own_texts(spark):
    common = [(i, " ".join(rng.choices([*WORDS, *["the", "of", "and"] * 90], k=150)), "en") for i in range(9_000)]
    rare = [(10_000 + i, prose(200), "xx") for i in range(60)]
    few = [(20_000, prose(200), "yy"), (20_001, prose(200), None)]
    found = by_id(quality_rules.judge(spark.createDataFrame(common + rare + few, "doc_id bigint, text string, lang string")))
    assert all(found[i].kept for i, _, _ in rare + few)
    assert found[10_000].word_distance < 0.1 and found[20_000].word_distance is None
    odd = spark.createDataFrame([*common, (30_000, prose(200), "en")], "doc_id bigint, text string, lang string")
    assert not by_id(quality_rules.judge(odd))[30_000].kept


def test_common_words_are_learned_in_any_language(spark):
    # Made-up texts around Danish function words, and one that only lists other words.
    usual = "og i det som en er til af den har".split()
    danish = [(i, " ".join(rng.choices([*WORDS, *usual * 40], k=200)), "da") for i in range(100)]
    flood = [(200, "tilbud " * 50_000, "da")]
    rows = [*danish, *flood, (201, prose(200), "da"), (202, None, "da"), (203, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    learned = {r.h for r in spark.createDataFrame([(w,) for w in usual], "w string").selectExpr("xxhash64(w) h").collect()}
    words = quality_rules.common_words(docs).collect()
    assert [r.lang for r in words] == ["da"] and learned <= set(words[0].usual_words)
    found = by_id(quality_rules.judge(docs))
    assert all(found[i].kept for i in range(100)) and not any(found[i].kept for i in range(200, 204))
    assert not found[201].base_failed and found[201].word_distance > quality_rules.MAX_WORD_DISTANCE


def test_neighbours_tell_repetition_from_prose(spark, empty):
    good = [(i, prose(60), 1) for i in range(60)]
    bad = [(100 + i, " ".join([w] * 40), 0) for i, w in enumerate(WORDS[:60])]
    df = spark.createDataFrame([*good, *bad, (500, None, None)], "doc_id bigint, text string, label int")
    model = quality_neighbours.learn(df, df.where("doc_id % 2 = 0"))
    found = by_id(quality_neighbours.score(df, model))
    right = [(found[i].score >= 0.5) == (label == 1) for i, _, label in good + bad if i % 2]
    assert np.mean(right) > 0.95 and 0 <= found[500].score <= 1
    nothing = quality_neighbours.learn(empty, df.where("false"))
    assert quality_neighbours.score(df, nothing).where("score = 0.5").count() == df.count()


def test_cross_entropy_prefers_the_target(spark, empty):
    rows = [(i, " ".join(rng.choices(WORDS[:50] if i % 2 else WORDS[50:100], k=80))) for i in range(80)]
    df = spark.createDataFrame([*rows, (900, None)], "doc_id bigint, text string")
    found = by_id(cross_entropy.score(df, df.where("doc_id % 2 = 1 and doc_id < 60")))
    assert max(found[i].difference for i in range(61, 80, 2)) < min(found[i].difference for i in range(60, 80, 2))
    assert found[900].difference is None
    untargeted = cross_entropy.score(df, empty)
    assert untargeted.count() == 81 and untargeted.where("target_loss < double('infinity')").count() == 80
    assert cross_entropy.score(empty, df).count() == 0


@pytest.mark.parametrize("size", [1 << 24, 20_000])
def test_cross_entropy_counts_every_word_and_pair(spark, monkeypatch, size):
    monkeypatch.setattr(cross_entropy, "CHUNK_BYTES", size)
    monkeypatch.setattr(cross_entropy, "BUCKET_BYTES", size)
    texts = [" ".join(f"w{i}" for i in rng.sample(range(12_000), 3_000)) for _ in range(8)] + ["w1 w2 rare pair", "one", "rare pair"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = by_id(cross_entropy.score(df, df.where("doc_id in (0, 8)")))
    words = [t.split() for t in texts]
    width = len({w for ws in words for w in ws}) + 1
    for name, group in (("target_loss", [words[0], words[8]]), ("background_loss", words)):
        single = Counter(w for ws in group for w in ws)
        pairs = Counter(p for ws in group for p in zip(ws, ws[1:]))
        for i, ws in enumerate(words):
            likely = [(single[w] + 1) / (single.total() + width) for w in ws]
            likely[1:] = [0.7 * pairs[p] / max(single[p[0]], 1) + 0.3 * x for p, x in zip(zip(ws, ws[1:]), likely[1:])]
            assert found[i][name] == pytest.approx(-np.log(likely).mean()), (name, i)


def test_archives_round_trip(spark, tmp_path):
    rows = [("u:1", 1, "http://a/\n b", "<p>x</p>"), ("u:2", 2, None, "<p>x</p>"), ("u:3", 3, "c", None), ("u:4", 4, "d", ""),
            ("u:5", None, "e", "café \r\n\r\n WARC/1.1")]
    records = spark.createDataFrame(rows, "record_id string, rank bigint, target_uri string, payload string")
    archives = warc.write_monolithic(warc.mark_revisits(records), f"{tmp_path}/a", max_bytes=500)
    done = warc.normalise(archives, f"{tmp_path}/b")
    found = {r.record_id: r for r in warc.read_records(done).collect()}
    assert {k: r.refers_to for k, r in found.items()} == {"u:1": "u:2", "u:2": None, "u:3": "u:4", "u:4": None, "u:5": None}
    assert bytes(found["u:5"].payload).decode() == rows[4][3]
    assert found["u:1"].payload_digest == found["u:2"].payload_digest and found["u:1"].payload_bytes == 8


def test_a_cut_archive_keeps_its_whole_records():
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    target, found = io.BytesIO(), []
    with pytest.raises(EOFError):
        for entry in warc.rewrite_members(io.BytesIO(gzip.compress(record + record[:-8])), target):
            found.append(entry)
    offset, length = found[0][:2]
    assert len(found) == 1 and gzip.decompress(target.getvalue()[offset:offset + length]) == record


def test_storage_faults_are_raised_and_damage_is_reported(spark, tmp_path):
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"

    class Faulty(io.BytesIO):
        def read(self, *size):
            raise OSError("made-up fault of the storage")
    with pytest.raises(OSError, match="made-up"):
        warc.rewrite_archive(Faulty(), io.BytesIO(), io.BytesIO())

    # The second archive is cut on purpose, the third is empty.
    whole = gzip.compress(record * 3)
    for name, raw, fails in (("whole", whole, False), ("cut", whole[:-12], True), ("empty", b"", True)):
        path = tmp_path / f"{name}.warc.gz"
        path.write_bytes(raw)
        archives = spark.createDataFrame([(str(path), 3)], warc.ARCHIVES)
        done = warc.normalise(archives, f"{tmp_path}/{name}")
        if fails:
            with pytest.raises(ValueError):
                warc.require_whole(done, archives)
        else:
            assert warc.require_whole(done, archives).first().n_records == 3


def test_texts_without_telling_terms_are_equal_only_if_their_content_is(spark):
    texts = ["This.", "Re.", "this", "?!", "...", "?!", prose(50), prose(50)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    nothing = spark.createDataFrame([], "term bigint")
    found = {i: r.fingerprint for i, r in by_id(imatch.fingerprints(df, nothing, ["doc_id"])).items()}
    assert found[0] == found[2] and found[3] == found[5] and len(set(found.values())) == 6
    assert all(len(f) == 8 * imatch.SUBSETS for f in found.values())
    pair = df.sparkSession.range(1).select(imatch.likeness(F.lit(found[6]), F.lit(found[7])))
    assert pair.first()[0] == 0.0


def test_long_words_are_hashed_to_their_end():
    long = "x" * (hashing.BLOCK + 10)
    a, b = (hashing.word_hashes(f"one {long}{end} two") for end in "ab")
    assert len(a) == 3 and a[0] == b[0] and a[2] == b[2] and a[1] != b[1]
    assert hashing.word_hashes(f"{long}a")[0] == a[1]
    assert hashing.word_hashes("one two").tolist() == [a[0], a[2]]


def test_the_pipeline_learns_from_documents_dropped_before(spark, tmp_path):
    good = [(i, prose(60), 1) for i in range(60)]
    bad = [(100 + i, " ".join([w] * 40), 0) for i, w in enumerate(WORDS[:60])]
    survivors = [*good[:20], (500, " ".join([WORDS[70]] * 40), None)]
    for folder, labelled in (("some", "quality is not null"), ("none", "false")):
        df = spark.createDataFrame([*good, *bad, survivors[-1]], "doc_id bigint, text string, quality int")
        df.select("doc_id", "text").write.parquet(f"{tmp_path}/{folder}/documents.parquet")
        df.where(labelled).select("doc_id", "quality").write.parquet(f"{tmp_path}/{folder}/labels.parquet")
    docs = spark.createDataFrame(survivors, "doc_id bigint, text string, quality int").drop("quality")
    kept = set(by_id(corpus_pipeline.keep_good(spark, docs, f"{tmp_path}/some")))
    assert kept == set(range(20))
    assert corpus_pipeline.keep_good(spark, docs, f"{tmp_path}/none").count() == 21


def test_target_documents_are_marked_without_moving_texts(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "concat('word ', id) as text")
    target = docs.where("doc_id % 3 = 0")
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "40000"}):
        marked = cross_entropy._marked(cross_entropy._chunked(docs), target)
        plan = marked._jdf.queryExecution().executedPlan().toString()
        n = marked.selectExpr("sum(bitmap_count(aimed))").first()[0]
    assert n == 6667
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_bitmaps_keep_wanted_texts_and_few_others(spark):
    texts = spark.range(40_000).selectExpr("id as doc_id", "'text' as text")
    wanted = texts.where("doc_id % 10 = 0").select("doc_id")
    kept = near_duplicates.likely_among(texts, wanted)
    assert kept.join(wanted, "doc_id", "left_semi").count() == 4_000
    assert kept.count() < 10_000
