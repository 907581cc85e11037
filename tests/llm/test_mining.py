"""Hard negatives, byte-level tokens and collocations on small made-up rows, against brute force and the library."""

import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from urbanpulse.llm import byte_bpe, collocations, cover_tree, hard_negatives, token_counts

rng = random.Random(11)
BYTE_BPE = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Bits of text on which the tokenizer's pattern and its merges disagree about boundaries.
BITS = ["a", "b", " ", "  ", "\n", "\r\n", "\t", "don't", "'s", "'", "'S", "!!", "'ve", "<|endoftext|>", "<|endo", "é", "ß'",
        "longword" * 3, "7", "中", "文字", "　", "\xa0", "\U0001f642", "\x1c", "\x85", "-", "_", "#", "́", "<", "|"]


def brute_force(rows, positives=5, negatives=5):
    found = []
    for anchor, label, vector, is_anchor in rows:
        if not is_anchor:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for i, l, v, _ in rows)
        for score, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
            near = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score]
            found += [(anchor, positive, r, i, -score, -s) for r, (s, i, _) in enumerate(near[:negatives], 1)]
    return found


@pytest.mark.parametrize("size", [9, 300])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)  # several blocks of anchors
    # Few different values, so that many scores tie; label 0 holds a third of the rows.
    rows = [(i, max(0, rng.randint(-1, 3)), [rng.randint(-size // 60, 4) for _ in range(6)], i % 10 == 0) for i in range(size)]
    df = spark.createDataFrame(rows + rows[:3], "id bigint, label int, vector array<bigint>, anchor boolean")
    odd = [(None, 1, [1], True, 0), (1_000, None, [1], True, 0), (1_001, 1, None, True, 0), (1_002, 1, [1, None], True, 0)]
    odd = spark.createDataFrame(odd, "id bigint, label int, vector array<bigint>, anchor boolean, rank int")
    found = hard_negatives.mine(df.unionByName(odd, allowMissingColumns=True))
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(rows))
    assert hard_negatives.mine(df.where("false")).count() == 0


def test_mixed_lengths_large_numbers_and_missing_partners(spark):
    rows = [(1, 5, [10**9, 1], True), (2, 5, [9 * 10**8], False), (3, 6, [899_999_999, 7, 9], False), (4, 7, [], True)]
    df = spark.createDataFrame(rows, "id bigint, label bigint, vector array<bigint>, anchor boolean")
    assert list(map(tuple, hard_negatives.mine(df).collect())) == [(1, 2, 1, 3, 9 * 10**17, 10**9 * 899_999_999 + 7)]
    with pytest.raises(ValueError, match="64 bits"):
        cover_tree.inner_products(np.array([[2**40]]), np.array([[2**40]]))


def test_a_cover_tree_covers_its_members_and_skips_nodes():
    numbers = np.random.default_rng(1)
    centres = numbers.integers(-900, 900, (40, 8))
    vectors = (centres[numbers.integers(0, 40, 4_000)] + numbers.integers(-9, 10, (4_000, 8))).astype(np.int16)
    tree = cover_tree.CoverTree.build(np.arange(4_000), numbers.integers(0, 2, 4_000), vectors)
    points = np.column_stack([tree.vectors, tree.extra])
    for (centre, start, end, child, last), radius in zip(tree.nodes, tree.radii):
        assert np.linalg.norm(points[start:end] - points[centre], axis=1).max() <= radius + 1e-6
        assert child == last or [start, end] == [tree.nodes[child, 1], tree.nodes[last - 1, 2]]
    assert sorted(tree.ids) == list(range(4_000))

    scored = []
    search = cover_tree.Search(cover_tree.CoverTree(tree.ids[:1], tree.labels[:1], tree.vectors[:1], *[np.zeros(0)] * 3),
                               np.array([0]), np.array([0]), np.array([10**9]), True, 5)
    verify = search._verify
    search._verify = lambda tree, start, end, wanting: (scored.append(end - start), verify(tree, start, end, wanting))
    search.visit(cover_tree.CoverTree.from_bytes(tree.to_bytes()))
    assert sum(scored) < 1_000
    scores = vectors.astype(int) @ tree.vectors[0].astype(int)
    labels = tree.labels[np.argsort(tree.ids)]
    same = np.flatnonzero((labels == tree.labels[0]) & (np.arange(4_000) != tree.ids[0]))
    assert search.ids[0].tolist() == same[np.lexsort((same, -scores[same]))][:5].tolist()


def test_byte_tokens_equal_the_librarys(spark):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(str(BYTE_BPE))
    texts = [None, "", " ", "acgt" * 9_000, *("".join(rng.choices(BITS, k=rng.randint(1, 40))) for _ in range(2_000))]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(7, texts[7], "repeated"), (None, "x", "")],
                               "doc_id bigint, text string, ids string")
    found = byte_bpe.encode_texts(df, BYTE_BPE.read_text("utf-8")).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        ids = whole.encode("x" if row.doc_id is None else texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == whole.decode(ids, skip_special_tokens=False)
    assert byte_bpe.encode_texts(df.where("false"), BYTE_BPE.read_text("utf-8")).count() == 0


def test_byte_tokens_of_other_definitions_come_from_whole_texts():
    other = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text("utf-8")
    known = byte_bpe.FragmentIds(other)
    text = "Two  words, don't split <|endoftext|> here"
    ids = known.tokenizer.encode(text, add_special_tokens=False).ids
    assert known.cut is None
    assert known.encode([text]) == [(np.array(ids, "<u4").tobytes(), known.tokenizer.decode(ids, skip_special_tokens=False).encode())]


def test_counting_an_unbroken_text_encodes_characters_in_proportion_to_its_length():
    class Watched:
        """A tokenizer that notes how many characters it is given."""

        def __init__(self):
            self.inner, self.n = token_counts.load_tokenizer(BYTE_BPE.read_text("utf-8")), 0

        def encode(self, text, **options):
            self.n += len(text)
            return self.inner.encode(text, **options)

        def __getattr__(self, name):
            return getattr(self.inner, name)

    for size in (20_000, 160_000):
        text, watched = "".join(rng.choices("acgt", k=size)), Watched()
        count = token_counts.count_long(watched, text, 1_000, 100)
        assert count == len(watched.inner.encode(text).ids) and watched.n < 5 * size


def strongest_phrases(docs, least, top):
    """What the collocations must be, by counting every phrase in a dictionary."""
    found, totals = {}, Counter()
    for text, lang in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    found.setdefault(lang or "und", Counter())[tuple(words[i:i + size])] += 1
    rows = []
    for lang, counts in found.items():
        chosen = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, a in chosen.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= 80 * counts[p[i:j]]}
        scored = []
        for p, a in chosen.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        rows += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                 for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


def test_pairs_are_counted_alike_in_dense_and_sparse_tiles(monkeypatch):
    left, right = (np.minimum(np.random.default_rng(i).geometric(0.02, 5_000), 400) - 1 for i in (1, 2))
    for bits, dense in ((10, 1 << 17), (4, 30), (4, 1)):
        monkeypatch.setattr(collocations, "TILE_BITS", bits)
        monkeypatch.setattr(collocations, "DENSE_FROM", dense)
        found = list(zip(*(x.tolist() for x in collocations.count_pairs(left, right))))
        assert {(a, b): n for a, b, n in found} == Counter(zip(left.tolist(), right.tolist())) and len(found) == len({f[:2] for f in found})


def test_long_texts_are_split_between_pieces(monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 30)
    text = "one two three, four five. six" * 40
    batch = pa.RecordBatch.from_pydict({"text": [text, None, text], "lang": ["en", "en", "de"]})
    blocks = [words for _, words in collocations._blocks([batch])]
    assert len(blocks) > 20
    assert sum(int(w.followed.sum()) for w in blocks) == 2 * sum(len(p.split()) - 1 for p in re.split("[.,]", text))


def test_collocations_equal_a_plain_count(spark):
    words = ["New", "york", "city", "of", "the", "a", "É", "\U0001f642", "x\x1cy", "strasse", "STRASSE", "new york city of"]
    docs = [("".join(rng.choices(words, k=1)[0] + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\r\n"]) for _ in range(60)),
             rng.choice(["en", "en", "de", None])) for _ in range(60)]
    docs += [docs[0]] * 20 + [(None, "en"), ("", "fr"), ("... !", "fr"), ("once only", "it"), ("la la la la la la la la", "es")]
    df = spark.createDataFrame([(*d, "clash", 1) for d in docs], "text string, lang string, phrase string, rank int")
    found = sorted(map(tuple, collocations.collocations(df.repartition(3), least=5, top=25).collect()))
    expected = strongest_phrases(docs, 5, 25)
    assert len(expected) > 60 and found == expected
    assert collocations.collocations(df.where("false")).count() == 0
