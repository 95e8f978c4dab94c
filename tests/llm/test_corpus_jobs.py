"""Corpus jobs against plain versions of themselves, on small rows that include odd ones.

All texts, vectors and labels here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from spendlens.llm import repeats, similarity, simhash
from spendlens.llm.components import connected_components
from spendlens.llm.encoders import encoder
from spendlens.llm.linededup import remove_repeated_lines
from spendlens.llm.mixing import mix_sources
from spendlens.llm.packing import best_fit_ranges, pack_documents
from spendlens.llm.quality import nth_smallest, score_quality
from spendlens.llm.tokencounts import count_tokens
from spendlens.llm.topk import top_k
from spendlens.llm.toxicity import look_up, model_ranges, score_toxicity
from spendlens.session import run_dir

WORDS = "river stone light over under green seven walking table of the and then märz straße".split()
EXTRA = "row string, rank int, doc string, lines string, size string, label string, part string"


def sentence(pick, n):
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", ".", "a", "ing"]) for _ in range(n))


def corpus(spark, n=60, seed=3):
    """Documents with copies, a null, an empty, a blank and a long text, and clashing extra columns."""
    pick = random.Random(seed)
    texts = [sentence(pick, pick.randint(1, 120)) for _ in range(n)]
    texts += [texts[0], texts[1] + " more", None, "", " \n\t ", sentence(pick, 6000), texts[5], None, "x"]
    rows = [(7 * k, t, "en", f"s{k % 3}" if k % 5 else None, len(t or "")) + ("?", 1, "?", "?", "?", "?", "?")
            for k, t in enumerate(texts)]
    return rows, spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, " + EXTRA)


@pytest.fixture(scope="module")
def docs(spark):
    rows, table = corpus(spark)
    return [r[:4] for r in rows], table.repartition(3).persist()


@pytest.fixture(scope="module")
def none(spark):
    return corpus(spark)[1].limit(0)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_word_wise_encoding_equals_the_library(library):
    odd = ["İstanbul", "ΣΑΣ", "á", "́x", "it's", "'s", "<|endoftext|>", "x<|startoftext|>y", "<|ENDOFTEXT|>",
           "\x1c", "\x85", "a...", "1,2.", "한국어", "😀😀", "''", "\n", "ª", "a.b,", "\x00", "‍", " b"]
    pick = random.Random(1)
    texts = ["".join(pick.choice(odd + [" "] * 8) for _ in range(pick.randint(0, 9))) for _ in range(2000)]
    found = encoder("word_bpe_49k.json")([t.encode() for t in texts])
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [
        library.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_other_tokenizers_encode_whole_texts(name):
    text = "Two  words,\n and 3 more."
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        want = SentencePieceProcessor(model_file=path).encode(text)
    else:
        want = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder(name)([text.encode()])[0], "<u4").tolist() == want


def test_token_counts_and_their_cache(spark, docs, none, library):
    rows, table = docs
    cache = run_dir(spark, "counts-test")
    want = {d: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for d, t, *_ in rows}
    for _ in range(2):
        got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(table, cache).collect()}
        assert got == want
        assert spark.read.parquet(cache).count() == len({t or "" for _, t, *_ in rows})
    assert count_tokens(none, cache).count() == 0
    assert [r.over_limit for r in count_tokens(table, cache, limit=0).where("n_tokens = 0").collect()] == [False] * 4


def test_best_fit_fills_sequences_without_overlap():
    pick = random.Random(2)
    lengths = Counter(pick.randint(1, 40) for _ in range(500))
    filled = defaultdict(list)
    ranges = best_fit_ranges(lengths, 50)
    for length in lengths:
        own = [r for r in ranges.tolist() if r[0] == length]
        for rank in range(lengths[length]):
            _, first, sequence, each, offset = max((r for r in own if r[1] <= rank), key=lambda r: r[1])
            filled[sequence + (rank - first) // each].append((offset + (rank - first) % each * length, length))
    for pieces in filled.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 50
    assert sum(map(len, filled.values())) == 500
    assert len(filled) <= 1.02 * sum(k * n for k, n in lengths.items()) / 50 + 1


def test_packed_pieces_cover_every_token(docs, none, library):
    rows, table = docs
    twice = table.union(table)  # repeated rows are packed one by one
    placed = pack_documents(twice, size=512).collect()
    texts = {d: t or "" for d, t, *_ in rows}
    found, sequences = Counter(), defaultdict(list)
    for r in placed:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids + [0]
        part = np.asarray(ids[r.start:r.start + r.length], "<u4")
        assert len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32 and r.start == 512 * r.piece
        found[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert found == {d: 2 * len(library.encode(t, add_special_tokens=False).ids) + 2 for d, t in texts.items()}
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert pack_documents(none).count() == 0


def test_line_windows_keep_the_first_occurrence(spark, none):
    passage = "one\ntwo \n\nthree\nfour"
    rows = [(3, "start\n" + passage + "\nend"), (1, passage), (5, passage), (2, "two\nthree"), (4, None), (6, ""),
            (7, "a\na\na\na\na"), (8, "one\ntwo\nthree"), (9, "x\n" * 3000), (9, "x\n" * 3000)]
    table = spark.createDataFrame([(d, t, "s", 1, "z") for d, t in rows],
                                  "doc_id bigint, text string, row string, k int, covered string")
    got = remove_repeated_lines(table)
    assert got.columns == [*table.columns, "n_lines", "n_removed"]
    kept = {r.doc_id: r.text for r in got.collect()}
    assert kept == {1: passage, 2: "two\nthree", 3: "start\nend", 4: None, 5: "", 6: "", 7: "a", 8: "",
                    9: "x\n"} and got.count() == len(rows)
    assert remove_repeated_lines(none).count() == 0


def bits(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def components(nodes, linked):
    root = {n: n for n in nodes}
    for a in nodes:
        for b in nodes:
            if linked(a, b) and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {n: new if r == old else r for n, r in root.items()}
    return root


def test_simhash_groups_equal_all_pairs(docs, none):
    rows, table = docs
    prints = {d: bits(t) for d, t, *_ in rows}
    want = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {r.doc_id: (r.fingerprint % 2 ** 64, r.component_id) for r in simhash.near_duplicates(table).collect()}
    assert got == {d: (prints[d], want[d]) for d in prints}
    assert simhash.near_duplicates(none).count() == 0


@pytest.mark.parametrize("distance", [1, 2, 3, 5])
def test_links_connect_fingerprints_within_the_distance(spark, distance):
    pick = random.Random(distance)
    prints = {0, 2 ** 64 - 1}
    for _ in range(12):
        at = pick.getrandbits(64)
        for _ in range(12):
            prints.add(at)
            for b in pick.sample(range(64), pick.randint(1, distance + 1)):
                at ^= 1 << b
    signed = [p - 2 ** 64 if p >> 63 else p for p in prints]
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint"), distance)
    got = {r.node: r.root for r in connected_components(links).collect()}
    want = components(signed, lambda a, b: ((a ^ b) % 2 ** 64).bit_count() <= distance)
    assert {p: got.get(p, p) for p in signed} == want


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(200, 260)] + [(5, 5), (160, 100)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 1 for i in range(200, 260)}, 1: 1}


@pytest.mark.parametrize("n, width", [(400, 16), (3, 4), (1, 2)])
def test_top_k_equals_all_products(spark, n, width):
    pick = np.random.default_rng(n)
    vectors = pick.normal(0, 0.2, (n, width)).astype(np.float32)
    vectors[n // 2:n // 2 + 20] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [None] * width), (1100, [float("nan")] * width), (1150, [float("inf")] * width)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    whole = np.floor(256 * vectors.astype(float)).astype(int)
    want = [(q, rank, i, s) for q in range(0, n, 50) for rank, (s, i) in enumerate(
        sorted((-int(whole[q] @ whole[i]), i) for i in range(n) if i != q)[:5], 1)]
    got = top_k(table, F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, got)) == [(q, rank, i, -s) for q, rank, i, s in want]
    assert top_k(table.limit(0), F.lit(True)).count() == 0


def test_top_k_counts_repeated_rows_once(spark):
    rows = [(0, [1.0, 0.0])] + [(i, [1.0 - i / 16, 0.5]) for i in range(1, 9)]
    table = spark.createDataFrame(rows + [rows[1]] * 4 + [rows[0]], "vec_id bigint, embedding array<float>")
    got = top_k(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in got] == [(i, i) for i in range(1, 6)]
    twin = spark.createDataFrame([rows[0], (1, [1.0, 0.5]), (1, [1.0, 0.25]), (2, [0.5, 0.0])], table.schema)
    assert [r.vec_id for r in top_k(twin, F.col("vec_id") == 0, 2).orderBy("rank").collect()] == [1, 1]


def test_mix_comes_near_its_targets(spark, none):
    pick = random.Random(4)
    rows = [(i, pick.choice(["a", "b", "b", "b", "b", "c", None, "é"]), pick.choice([0, 1, 5, 80, 2000])) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    got = mix_sources(table).select("row.*", "source_size", "target", "copies").collect()
    sizes = Counter()
    for _, s, n in rows:
        sizes[s] += n
    order = sorted(sizes, key=lambda s: (s is None, s))
    left, open_, targets = 1.5 * sum(sizes.values()), {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, {}
    while open_:
        unit = left / sum(open_.values())
        over = [s for s, w in open_.items() if w * unit > 2 * sizes[s]]
        for s in over or list(open_):
            targets[s] = 2.0 * sizes[s] if over else open_[s] * unit
            left -= targets[s] if over else 0
            del open_[s]
    taken = Counter()
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source]) and 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
    assert all(abs(taken[s] - targets[s]) <= 4000 for s in sizes) and len(got) == len(rows)
    again = mix_sources(table.repartition(5)).select("row.*", "source_size", "target", "copies").collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    empty = none.select("doc_id", "source", F.lit(0).cast("long").alias("size"))
    assert mix_sources(empty).count() == 0


@pytest.mark.parametrize("crowded", [repeats.CROWDED, 1])
def test_repeated_strings_go_and_the_rest_stays(spark, none, crowded):
    pick = random.Random(6)
    make = lambda n: "".join(pick.choice("abcdé ") for _ in range(n))
    shared = make(300)
    rows = [(1, make(500)), (2, make(50) + shared + make(40)), (3, shared), (4, None), (5, ""), (6, make(199)),
            (7, "ab" * 400), (8, make(80) + shared[:199] + make(90)), (9, make(900)), (10, make(20) + shared[90:] + make(9)),
            (11, shared[20:260] + make(3) + shared[:210])]
    rows += [(12, rows[0][1]), (12, rows[0][1]), (13, rows[8][1][:450] + "!" + rows[8][1][450:])]
    texts, starts = [(d, (t or "").encode()) for d, t in rows], Counter()
    for _, t in texts:
        starts.update(t[i:i + 200] for i in range(len(t) - 199))
    want = []
    for d, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if starts[t[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        want.append((d, len(t), sum(gone), len(re.findall(b"\1+", gone)), bytes(c for c, g in zip(t, gone) if not g)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in
           repeats.remove_repeats(table, crowded=crowded).collect()]
    assert sorted(got) == sorted(want)
    assert repeats.remove_repeats(none).count() == 0


def test_transform_finds_all_repeated_starts():
    pick = random.Random(1)
    for _ in range(100):
        length, base = pick.choice([8, 9, 12, 20]), bytes(pick.choice(b"ab") for _ in range(60))
        text = b"".join(bytes(pick.choice(b"ab") for _ in range(pick.randint(0, 15))) + base[a:a + pick.randint(0, 40)]
                        + b"\xff" for a in (pick.randint(0, 50) for _ in range(pick.randint(1, 8))))
        whole = [text[i:i + length] for i in range(len(text))]
        count = Counter(w for w in whole if len(w) == length and b"\xff" not in w)
        got = repeats.repeated_starts(np.frombuffer(text, np.uint8), length)
        assert got.tolist() == [count[w] > 1 for w in whole]


def test_window_entropy_equals_its_definition():
    text = (sentence(random.Random(8), 60) + "a" * 100).encode()
    got = similarity.window_entropies(np.frombuffer(text, np.uint8))
    for i, entropy in enumerate(got):
        share = np.array(list(Counter(text[i:i + 64]).values())) / 64
        assert entropy == pytest.approx(-(share * np.log2(share)).sum(), abs=1e-9)


def test_digests_of_texts_counted_together(monkeypatch):
    """A text's digest doesn't depend on its neighbours, however short, long or uniform they are."""
    rng = np.random.default_rng(3)
    texts = [b"", b"a", b"b" * 64, b"b" * 65, "Käse ".encode() * 300, b"",
             *[rng.integers(0, kinds, size, np.uint8).tobytes() for kinds in (2, 50, 256) for size in (63, 127, 128, 700)]]
    alone = [next(similarity.digests([text])).tolist() for text in texts]
    calls, count = [], similarity.window_moves
    monkeypatch.setattr(similarity, "window_moves", lambda data: (calls.append(len(data)), count(data))[1])
    assert [d.tolist() for d in similarity.digests(texts)] == alone and len(calls) == 1
    monkeypatch.setattr(similarity, "COUNTED_BYTES", 500)
    assert [d.tolist() for d in similarity.digests(texts)] == alone and len(calls) > 3


def test_fingerprints_of_neighbours(spark, docs, none, monkeypatch):
    monkeypatch.setattr(similarity, "SLICE_ROWS", 9)
    rows, table = docs
    got = {r.doc_id: r for r in similarity.compare_with_next(table).collect()}
    down = sorted(rows, key=lambda r: -r[0])
    assert len(got) == len(rows)
    prints = {}
    for (d, text, *_), (_, after, *_) in zip(down, down[1:] + down[:1]):
        text, after, r = text or "", after or "", got[d]
        third = len(text) // 3
        changed = text[:len(text) - third] + after[:third]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint and 0 <= r.near_next <= 1
        assert prints.setdefault(changed, r.edited_fingerprint) == r.edited_fingerprint
        if len(text) > 400:
            assert 0.4 < r.near_edited and r.near_next < 0.5
    assert similarity.compare_with_next(none).count() == 0
    repeated = spark.createDataFrame([(1, "one"), (1, "one"), (None, "two"), (1, "three")], "doc_id bigint, text string")
    assert similarity.compare_with_next(repeated).count() == 4


def labelled(spark, n=400):
    """Clean prose, some of it with made-up insults, some of it shouted."""
    pick, rows, labels = random.Random(9), [], []
    for i in range(n):
        toxic, poor, words = i % 5 == 0, i % 4 == 1, sentence(pick, pick.randint(30, 200)).split()
        for _ in range(6 * toxic):
            words.insert(pick.randrange(len(words)), pick.choice(["grubblehead", "snotwhistler", "mudbrained"]))
        text = " ".join(words)
        rows.append((i, text.upper().replace(" ", "!! ") if poor else text))
        labels.append((i, int(not poor), int(toxic)))
    rows += [(n, None), (n + 1, ""), (n + 2, "word " * 20000), (None, "x"), (3, rows[3][1])]
    labels += [(n, None, None), (None, 1, 0), (3, *labels[3][1:]), (n + 9, 1, 1)]
    return (rows, labels, spark.createDataFrame(rows, "doc_id bigint, text string"),
            spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))


@pytest.mark.parametrize("score, place", [(score_quality, 1), (score_toxicity, 2)])
def test_classifiers_are_right_on_held_out_rows(spark, score, place):
    rows, labels, table, known = labelled(spark)
    got = score(table, known.where("doc_id % 3 < 2")).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
    truth = {r[0]: r[place] for r in labels[:400]}
    held = [r.predicted == truth[r.doc_id] for r in got if r.doc_id is not None and r.doc_id < 400 and r.doc_id % 3 == 2]
    assert np.mean(held) >= 0.95
    assert score(table.limit(0), known).count() == 0
    assert score(table, known.limit(0)).count() == len(rows)


def test_a_rare_insult_keeps_its_own_evidence(spark):
    # Made-up words; their letters fall together with the insult's when hashed by the golden ratio to 22 bits.
    common = "mareno fodiso gokeet daatat azocli duixqa qoolat yateun".split()
    pick, rows = random.Random(11), []
    for i in range(600):
        text = "grubblehead" if i % 20 == 0 else " ".join(pick.choice(common) for _ in range(150))
        rows.append((i, text, int(i % 20 == 0)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    got = score_toxicity(table, table.where("doc_id % 3 < 2")).where("doc_id % 3 = 2").collect()
    assert {r.doc_id for r in got if r.predicted} == {i for i in range(600) if i % 20 == 0 and i % 3 == 2}


def test_evidence_is_found_in_every_range(spark):
    table = spark.range(0, 90_000, 3).select(F.col("id").alias("expression"), (F.col("id") / 7).alias("evidence"))
    ranges = model_ranges(table, size=1000)
    found = np.random.default_rng(2).integers(-5, 90_005, 5000)
    known = (found % 3 == 0) & (found >= 0) & (found < 90_000)
    assert len(ranges) > 1 and np.array_equal(look_up(found, ranges), np.where(known, found / 7, 0))
    assert model_ranges(table.limit(0)) == []


def pipeline_rows(spark, rows):
    """Documents with all columns of the pipeline from (doc_id, text)."""
    return spark.createDataFrame([(d, t, "en", "s", len(t)) for d, t in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")


def test_a_document_delivered_again_and_again_counts_once(spark):
    pick = random.Random(12)
    texts = [sentence(pick, 60) for _ in range(4)]
    table = pipeline_rows(spark, [(1, texts[0])] * 5 + [(2, texts[1]), (3, texts[1]), (4, texts[2])])
    kept = corpus_pipeline.keep_one_of_each_group(spark, table, "")
    assert sorted(map(tuple, kept.select("doc_id", "text").collect())) == [(1, texts[0]), (2, texts[1]), (4, texts[2])]
    # One source is taken one and a half times.
    assert 11 <= corpus_pipeline.mix(spark, table, "").count() <= 13


def test_documents_without_an_id_are_judged_like_others(spark, tmp_path):
    rows, _, _, known = labelled(spark)
    known.write.parquet(str(tmp_path / "labels.parquet"))
    good, poor = rows[2][1] + " river", rows[1][1] + " RIVER!!"
    table = pipeline_rows(spark, [r for r in rows[:400]] + [(None, good), (None, poor)])
    kept = corpus_pipeline.keep_good(spark, table, str(tmp_path))
    assert [r.text for r in kept.where("doc_id is null").collect()] == [good]
    pick = random.Random(13)
    unnamed = pipeline_rows(spark, [(None, sentence(pick, 60)) for _ in range(6)])
    alone = corpus_pipeline.keep_one_of_each_group(spark, unnamed.union(unnamed), "")
    assert sorted(r.text for r in alone.collect()) == sorted(r.text for r in unnamed.collect())
    assert 8 <= corpus_pipeline.mix(spark, unnamed, "").count() <= 10


def test_quality_threshold_comes_from_all_labelled_rows(spark):
    pick, rows = random.Random(14), []
    for i in range(600):  # classes overlap, so that the threshold decides
        words = sentence(pick, 60).split()
        shouted = pick.gauss(20 if i % 3 else 30, 8)
        rows.append((i, " ".join(w.upper() if k < shouted else w for k, w in enumerate(words)), int(i % 3 > 0)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    assert score_quality(table, table, learning_rows=40).where("predicted = 0").count() == 200


def test_nth_smallest_is_exact(spark):
    values = np.random.default_rng(3).normal(0, 1, 3000).round(2) ** 5
    table = spark.createDataFrame([(float(v),) for v in values], "found double").persist()
    assert [nth_smallest(table, n, few=5) for n in (1, 1500, 3000)] == np.sort(values)[[0, 1499, 2999]].tolist()
