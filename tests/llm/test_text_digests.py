"""The reports over whole tables against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from annospark.llm import queries
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request) -> str:
    return data_dir(request.param)


def _texts(spark, base: str) -> dict[int, str]:
    return {r[0]: r[1] or "" for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()}


def _by_id(df) -> dict:
    rows = df.collect()
    out = {r[0]: r for r in rows}
    assert len(out) == len(rows)
    return out


def _ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_licenses(spark, base):
    texts, got = _texts(spark, base), _by_id(queries.document_licenses(spark, base))
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    assert got.keys() == texts.keys()
    for doc, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _ascii_lower(text))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts, row = [p[0] for p in places], got[doc]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({p[1] for p in places})))
        assert set(filter(None, row.base_labels.split(","))) <= set(filter(None, row.labels.split(",")))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_packing_is_lossless_and_full(spark, base):
    texts, rows = _texts(spark, base), queries.packed_sequences(spark, base).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert pieces.keys() == texts.keys()
    for doc, text in texts.items():
        ids, at = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"), 0
        for p in sorted(pieces[doc], key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at and p.length > 0
            at += p.length
        assert at <= 1024 and at & at - 1 == 0  # full, or a power of two: no padding


def _plain_simhash(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", _ascii_lower(text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, base):
    texts, got = _texts(spark, base), _by_id(queries.near_duplicate_documents(spark, base))
    ids = np.array(sorted(texts))
    fps = np.array([_plain_simhash(texts[i]) for i in ids.tolist()], np.uint64)
    near = np.bitwise_count(fps[:, None] ^ fps[None]) <= 4
    least = ids.copy()
    while (lower := np.array([least[n].min() for n in near])).tolist() != least.tolist():
        least = lower
    assert [(got[i].fingerprint, got[i].component_id) for i in ids.tolist()] == [
        (f"{f:016x}", c) for f, c in zip(fps.tolist(), least.tolist())]


def test_encoding_and_decoding(spark, base):
    texts, got = _texts(spark, base), _by_id(queries.encoded_documents(spark, base))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for doc, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert tuple(got[doc])[1:4] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                                        hashlib.sha256(decoded.encode()).hexdigest())


def test_copies(spark, base):
    texts, got = _texts(spark, base), _by_id(queries.document_copies(spark, base))
    groups = defaultdict(list)
    for doc, text in texts.items():
        groups[text].append(doc)
    assert {d: tuple(r) for d, r in got.items()} == {
        d: (d, max(groups[t]), len(groups[t]), d == max(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for d, t in texts.items()}


def test_known_secrets(spark, base):
    texts, got = _texts(spark, base), _by_id(queries.document_secrets(spark, base))
    kinds = [("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
              lambda m: len(m[2]) >= 6),
             ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20), ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24)]
    for doc, text in texts.items():
        spans = sorted((m.start(), k, m.end()) for k, (_, pattern, good) in enumerate(kinds) for m in pattern.finditer(text) if good(m))
        named = [f"{kinds[k][0]}:{a}:{b}" for a, k, b in spans]
        row = got[doc]
        assert row.base_sha256 == hashlib.sha256(",".join(named).encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[1] == k for s in spans) for k in range(3)]
        assert set(named) <= set(row.spans.split(",")) | {""}


def test_nearest_vectors(spark, base):
    rows = spark.read.parquet(f"{base}/embeddings.parquet").collect()
    good = [(r.vec_id, np.array(r.embedding, float)) for r in rows if r.embedding is not None and None not in r.embedding]
    good = [(i, v) for i, v in good if np.isfinite(v).all() and v.any()]
    ids, vectors = np.array([i for i, _ in good]), np.stack([v for _, v in good])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    want = {}
    for q in range(len(ids)):
        if ids[q] % 50 == 0:
            cosine = vectors @ vectors[q]
            order = [i for i in np.lexsort((ids, -cosine.round(12))) if i != q][:5]
            want |= {(int(ids[q]), k + 1): (int(ids[i]), cosine[i]) for k, i in enumerate(order)}
    got = {(r.query_id, r.rank): r for r in queries.nearest_vectors(spark, base).collect()}
    assert got.keys() == want.keys()
    same = sum(got[k].vec_id == want[k][0] and abs(got[k].score - want[k][1]) < 1e-12 for k in want)
    assert same >= 0.9 * len(want)


def test_page_text_holds_the_article_alone(spark, base):
    import html
    pages = {r.page_id: r.html or "" for r in spark.read.parquet(f"{base}/pages.parquet").collect()}
    got = _by_id(queries.page_main_text(spark, base))
    assert got.keys() == pages.keys()
    for page, source in pages.items():
        # These pages keep their text in one article of headings and paragraphs.
        article = (re.findall("(?s)<article>(.*)</article>", source) or [""])[0]
        parts = re.split("<h1>|</h1>|<p>|</p>", article.replace("<br>", " ").replace("<b>", ""))
        lines = [" ".join(html.unescape(p).split()) for p in parts]
        assert got[page].text == "\n".join(x for x in lines if x)
        assert got[page].n_chars == len(got[page].text)


def test_shards_fit_and_hold_every_document(spark, base):
    from annospark.llm.sharding import assign_shards
    texts = _texts(spark, base)
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for limit in (20_000, 1 << 30):
        got = _by_id(assign_shards(docs, limit=limit))
        assert {d: r.bytes for d, r in got.items()} == {d: len(t.encode()) for d, t in texts.items()}
        shards = defaultdict(list)
        for r in got.values():
            shards[r.shard].append(r.bytes)
        assert all(sum(s) <= limit or len(s) == 1 for s in shards.values())
        # Names are leading bits: none begins with another.
        names = sorted(shards)
        assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert names == [""]
