"""Rearranged texts, the manifest and record files against plain versions of themselves.

All documents here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendlens.llm import queries
from spendlens.llm.crc32c import masked_crc32c
from spendlens.llm.fillmiddle import fill_in_middle, restore
from spendlens.llm.manifest import build_manifest, check_documents
from spendlens.llm.records import read_index, read_records, write_records
from spendlens.session import run_dir

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, "
          "tree string, slot int, digests string, form string, start int, file string")
PIECES = ["river", "Stone", " ", "  ", "\n", "é", "漢字", "😀", "<", ">", "<P", "7", "'", "straße", "-"]


def build(spark, n=150, seed=5):
    """Documents with odd texts, a long one, null and negative ids, and clashing extra columns."""
    pick = random.Random(seed)
    texts = ["".join(pick.choice(PIECES) for _ in range(pick.randint(0, 60))) for _ in range(n)]
    texts += [None, "", "a <P> b", "x<M>", "<S>", "word " * 700_000, "é" * 900_000]
    ids = [None, -5, -(1 << 40), 1 << 50, *range(3, 3 + 7 * len(texts), 7)][:len(texts)]
    rows = [(i, t, pick.choice(["en", None]), pick.choice(["a", "a", "a", "b", "", None, "é"]), k if k % 9 else None)
            for k, (i, t) in enumerate(zip(ids, texts))]
    rows.append((1 << 60, "alone", "en", "single", 5))
    return rows, spark.createDataFrame([r + ("?", 1, "?", "?", 1, "?") for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def docs(spark):
    rows, table = build(spark)
    return rows, table.persist()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def cut(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(p) for p in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_go_to_the_end_and_come_back(docs, none):
    rows, table = docs
    got = {r.doc_id: tuple(r)[1:] for r in restore(fill_in_middle(table)).collect()}
    assert got == {r[0]: (*cut(*r[:2]), r[1] or "") for r in rows}
    assert {r[1] for r in got.values()} == {"plain", "psm", "spm"}
    assert restore(fill_in_middle(none)).count() == 0


def test_a_damaged_arrangement_is_refused(spark):
    broken = spark.createDataFrame([("<P>a<S>b", "psm")], "output string, form string")
    with pytest.raises(PythonException, match="three marks"):
        restore(broken).collect()


def hashed(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row
    return hashed(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def climb(nodes):
    """The root over ``nodes`` and each one's siblings, level by level."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, p in zip(paths, place):
            run = nodes[p // 16 * 16:p // 16 * 16 + 16]
            path.append((run[:p % 16], run[p % 16 + 1:]))
        nodes, place = [hashed(*nodes[a:a + 16]) for a in range(0, len(nodes), 16)], [p // 16 for p in place]
    return nodes[0], paths


def proofs(rows):
    """Leaf, source's digest, root and digest of all siblings, by id."""
    by_source = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        by_source.setdefault(row[3], []).append(row)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [climb([leaf(r) for r in by_source[s]]) for s in names]
    root, above = climb([t[0] for t in trees])
    return {row[0]: (leaf(row), subroot, root, hashed(*[d for b, a in path + up for d in b + a]))
            for name, (subroot, paths), up in zip(names, trees, above) for row, path in zip(by_source[name], paths)}


def test_manifest_proves_every_document(docs, none):
    rows, table = docs
    manifest = build_manifest(table).persist()
    want = proofs(rows)
    got = {r.doc_id: r for r in check_documents(table, manifest).collect()}
    assert {i: (r.leaf, r.subroot, r.root, r.proof_sha256) for i, r in got.items()} == want
    assert all(r.verified and r.folded_root == r.root for r in got.values())
    changed = check_documents(table.withColumn("text", F.concat("text", F.lit("."))), manifest).collect()
    assert {r.doc_id for r in changed if r.verified} == {r[0] for r in rows if r[1] is None}
    strange = check_documents(table.limit(1).withColumn("doc_id", F.lit(1)), manifest).first()
    assert not strange.verified and strange.leaf is None
    assert build_manifest(none).count() == 0 and check_documents(none, manifest).count() == 0


def test_manifest_takes_copies_once_and_one_content_for_an_id(spark):
    rows = [(k, f"t{k}", None, "s", k) for k in range(40)]
    other = (7, "other", None, "s", 7)
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    table = spark.createDataFrame(rows + rows[:20] + [other], schema)
    got = check_documents(table, build_manifest(table)).collect()
    stands = min(rows[7], other, key=leaf)
    want = proofs([r for r in rows if r[0] != 7] + [stands])
    assert len(got) == 61 and {r.root for r in got} == {want[0][2]}
    assert sum(not r.verified for r in got) == (1 if stands != other else 2)


def checksum(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    crc ^= 0xFFFFFFFF
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def test_checksums_of_many_records():
    pick = np.random.default_rng(1)
    bounds = np.cumsum([0, 1, 2, 63, 64, 65, 1000, 8, 5000])
    units = pick.integers(0, 1 << 16, bounds[-1]).astype("<u2")
    assert masked_crc32c(units, bounds).tolist() == [
        checksum(units[a:b].tobytes()) for a, b in zip(bounds, bounds[1:])]


@pytest.mark.parametrize("wide", [False, True])
def test_records_come_back_in_any_order(spark, docs, none, wide):
    rows, table = docs
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    folder, end = run_dir(spark, "records-test"), 70_000 if wide else 2
    write_records(table, folder, end)
    at, want = 0, {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.asarray(library.encode(row[1] or "", add_special_tokens=False).ids + [end], "<u4")
        want[row[0]] = (at, ids.tobytes())
        at += len(ids)
    assert {r.doc_id: (r.start, bytes(r.ids)) for r in read_records(spark, folder).collect()} == want
    chosen = read_index(spark, folder).where("n_tokens % 2 = 0").orderBy(F.rand(3))
    found = {r.doc_id: (r.start, bytes(r.ids)) for r in read_records(spark, folder, chosen).collect()}
    assert found == {d: w for d, w in want.items() if len(w[1]) % 8 == 0}
    empty = run_dir(spark, "records-test")
    write_records(none, empty, 2)
    assert read_records(spark, empty).count() == 0


def test_a_damaged_record_is_noticed(spark, tmp_path):
    table = spark.createDataFrame([(1, "some words here"), (2, "and more")], "doc_id bigint, text string")
    write_records(table.coalesce(1), str(tmp_path / "r"), 2)
    path = next((tmp_path / "r" / "data").glob("*.records"))
    data = bytearray(path.read_bytes())
    length = int.from_bytes(data[:8], "little")
    assert checksum(data[:8]) == int.from_bytes(data[8:12], "little")
    assert checksum(data[12:12 + length]) == int.from_bytes(data[12 + length:16 + length], "little")
    data[14] ^= 1
    path.write_bytes(data)
    with pytest.raises(PythonException, match="checksum"):
        read_records(spark, str(tmp_path / "r")).collect()


def test_queries_return_digests_of_texts_and_ids(spark, small):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    for row in queries.middles_rearranged(spark, small).collect():
        n, form, prefix, middle, output = cut(row.doc_id, texts[row.doc_id])
        assert tuple(row) == (row.doc_id, n, form, prefix, middle, hashed(output), hashed(texts[row.doc_id]))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = queries.token_records(spark, small).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == sorted(texts)
    at = 0
    for row in rows:
        ids = np.asarray(library.encode(texts[row.doc_id], add_special_tokens=False).ids + [2], "<u4")
        assert tuple(row)[1:] == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
