"""Decontamination, token output, mixing, secrets and search against plain versions of each."""

from __future__ import annotations

import base64
import gzip
import os
import random
import re
import time
import zlib
from urllib.parse import quote

import numpy as np
import pytest

from encore.llm import simple8b
from encore.llm.decontamination import contamination, drop_contaminated
from encore.llm.exact_topk import nearest
from encore.llm.mixing import mix_sources, take_mix
from encore.llm.secret_scan import all_spans, find_secrets
from encore.llm.token_output import read_token_ids, read_token_index, write_token_ids
from encore.session import run_dir

from tests.llm.rows import documents, words

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_equals_a_search_for_every_window(spark):
    items = [(1, words(40, 1)), (2, words(20, 2)), (3, "only five words stand here"), (4, None), (5, "!!"), (6, words(40, 1)), (7, "a " * 30)]
    pool = [t for _, t in items if t]
    texts = [None, "", "?!", "only five Words stand HERE", words(3000, 9, 5), "a " * 40, "b " + "a " * 12]
    for i in range(60):
        part = pool[i % len(pool)].split()
        cut = part[i % 7 : i % 7 + 5 + i % 25]
        texts.append(" ".join([words(i * 7, i), *cut, "Été,", words(i * 9, i + 50), *cut[::-1], *part[: i % 15]]))
    got = {
        r["doc_id"]: r for r in contamination(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    }
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        have, hit, found = _plain_words(text), set(), set()
        for item, of in items:
            want = _plain_words(of)
            size = min(13, len(want))
            for at in range(len(want) - size + 1) if want else ():
                for j in range(len(have) - size + 1):
                    if have[j : j + size] == want[at : at + size]:
                        hit.update(range(j, j + size))
                        found.add(item)
        row = got[i]
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(have), len(hit), sorted(found)), i
        assert row["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(have))
        inside = sum(len(_plain_words(text[s["start"] : s["end"]])) for s in row["spans"])
        assert inside == len(hit)


def test_contaminated_documents_go_and_others_stay(spark):
    item = words(30, 3)
    docs = documents(spark, [item, words(100, 4), item + " " + words(2000, 5), None, ""])
    kept = drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3, 4]


@pytest.mark.parametrize("top", [0, 1, 9, 1000, 49407, 2**45, 2**64 - 1])
def test_simple8b_round_trip(top):
    rng = np.random.default_rng(top % 1000)
    for n in (0, 1, 2, 59, 60, 61, 500):
        values = rng.integers(0, top, n, dtype=np.uint64, endpoint=True)
        assert np.array_equal(simple8b.decode(simple8b.encode(values)), values)
    like_escapes = np.array([15 << 60] * 5 + [1, 2], dtype=np.uint64)
    assert np.array_equal(simple8b.decode(simple8b.encode(like_escapes)), like_escapes)


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "  \n\t ", "Été it's 42% <|endoftext|>", "é ́x\x1cy z", words(30_000, 1), "日本語\r\nб", *[words(50, i) for i in range(40)]]
    out = run_dir(spark, "token-test")
    write_token_ids(documents(spark, texts).repartition(5), out, path, 1)
    plain = Tokenizer.from_file(path)
    want = [[*plain.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    index = {r["doc_id"]: r for r in read_token_index(spark, out).collect()}
    ids = {r["doc_id"]: r["ids"] for r in read_token_ids(spark, out).collect()}
    start = 0
    for i, own in enumerate(want):
        assert ids[i] == own
        assert index[i].asDict() == {
            "doc_id": i, "start": start, "n_tokens": len(own), "ids_crc32": zlib.crc32(np.array(own, dtype="<u4").tobytes())
        }
        start += len(own)


def test_mix_meets_the_targets(spark):
    texts = [words(5 + i % 40, i) for i in range(1500)] + [None, " \t"]
    sources = [("hot", "b", "C", None, "hot")[i % 5] for i in range(1500)] + ["empty", "b"]
    docs = documents(spark, texts, sources)
    rows = mix_sources(docs).collect()
    assert len(rows) == len(texts)
    by = {}
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").split()) and 0 <= r["taken"] <= 3 * r["size"]
        by.setdefault(r["source"], []).append(r)
    total = sum(r["size"] for r in rows)
    assert sum(own[0]["target"] for own in by.values()) == pytest.approx(total)
    assert by["empty"][0]["target"] == 0
    ratio = {s: own[0]["target"] / w for s, own, w in ((s, by[s], w) for s, w in (("C", 1), ("b", 2), ("hot", 1), (None, 2)))}
    assert ratio["C"] == pytest.approx(ratio["b"]) == pytest.approx(ratio["hot"])  # the empty source, fourth, weighs 3
    for own in by.values():
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
    again = {r["doc_id"]: r["taken"] for r in mix_sources(docs.repartition(7)).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in rows}
    copies = {r["doc_id"]: r["count"] for r in take_mix(docs).groupBy("doc_id").count().collect()}
    assert copies == {r["doc_id"]: r["copies"] for r in rows if r["copies"]}
    assert mix_sources(docs.limit(0)).count() == 0


def test_mix_of_equally_long_documents_is_exact(spark):
    docs = documents(spark, ["word"] * 6000, ["a", "b"] * 3000)
    taken = {r["source"]: r["taken"] for r in mix_sources(docs).groupBy("source").agg({"taken": "sum"}).toDF("source", "taken").collect()}
    assert taken == {"a": 2000, "b": 4000}


def test_secrets_are_found_through_every_layer(spark):
    secret = "password: hunter2hunter2"  # made up, as are all credentials here
    b64 = lambda data: base64.b64encode(data).decode()
    wrapped = {
        "plain": secret,
        "url": quote(secret),
        "twice": quote(quote(secret, safe=""), safe=""),
        "escaped": "".join(f"\\u{ord(c):04x}" for c in secret),
        "base64": b64(secret.encode()),
        "packed": b64(gzip.compress(secret.encode())),
        "deep": quote(b64(zlib.compress(b64(secret.encode()).encode()))),
    }
    for name, part in wrapped.items():
        text = f"see {part} end"
        plain, found = all_spans(text)
        assert bool(plain) == (name == "plain"), name
        assert any(k == "assign" and 4 <= a < b <= 4 + len(part) for k, a, b in found), name
    docs = documents(spark, [None, "", "TOKEN='abc' secret=abcdefg AKIA" + "A" * 16 + " " + "0af" * 8, "x" * 100_000])
    got = {r["doc_id"]: [tuple(s) for s in r["plain"]] for r in find_secrets(docs).collect()}
    assert got == {0: [], 1: [], 2: [("assign", 12, 26), ("access", 27, 47), ("hex", 48, 72)], 3: []}


def _hidden(text):
    """Spans that only decoding finds."""
    plain, found = all_spans(text)
    return [s for s in found if s not in plain]


def test_no_layer_hides_a_secret(spark):
    secret = b"password: hunter2hunter2"  # made up, as are all credentials here
    deep = secret
    for _ in range(12):
        deep = gzip.compress(deep)
    far = gzip.compress(words(400_000, 1).encode() + b" " + secret + b" " + words(300_000, 2).encode())
    b64 = lambda data: base64.b64encode(data).decode()
    parts = {
        "many levels of compression": b64(deep),
        "far into packed data": b64(far),
        "wrapped lines": base64.encodebytes(gzip.compress(secret + words(90, 1).encode())).decode().strip(),
        "a NUL byte": b64(b"\x00\x01" + secret + b"\xff"),
        "part of a path": f"https://a.test/v1/get/{b64(secret)}/x",
        "an unreadable byte beside it": f"https://a.test/caf%E9?{quote(secret.decode())}",
    }
    for name, part in parts.items():
        spans = _hidden(f"see {part} end")
        assert any(k == "assign" and 4 <= a < b <= 4 + len(part) for k, a, b in spans), name


def test_long_chains_of_encodings_take_little_time():
    secret = quote("password: hunter2hunter2")  # made up
    begin = time.process_time()
    for text in ("%" + "25" * 50_000 + "41", secret.replace("%", "%" + "25" * 20_000), "\\u005c" + "u005c" * 20_000 + "u0041", "%25" * 33_000):
        all_spans(text)
    assert _hidden(secret.replace("%", "%" + "25" * 20_000))
    assert time.process_time() - begin < 5


def test_plain_secrets_equal_a_plain_search(spark):
    rng = random.Random(5)
    pool = ["password", "Secret", "api_key", "TOKEN", "=", ":", " ", '"', "'", "AKIA" + "Z9" * 8, "0af3" * 6, "abcdef", "%41", "é", "\n", "x.y/z"]
    for _ in range(400):
        text = "".join(rng.choice(pool) for _ in range(30))
        want = [("assign", *m.span()) for m in re.finditer(ASSIGN, text, re.I | re.A) if len(m[2]) >= 6]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        plain, found = all_spans(text)
        assert sorted(plain) == sorted(want) and set(plain) <= set(found)


def test_nearest_equals_sorting_all_scores(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.normal(0, 0.3, 8).astype(np.float32).tolist()) for i in range(400)]
    rows += [(i, rows[0][1]) for i in range(400, 450)]  # ties
    odd = [(900, None), (901, [float("nan")] * 8), (902, [None] * 8), (903, [1.0]), (904, [float("inf")] * 8)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(6)
    got = nearest(vectors, vectors.where("vec_id % 50 = 0"), k=10).orderBy("query_id", "rank").collect()
    whole = np.floor(np.array([v for _, v in rows], dtype=np.float32).astype(float) * 1024).astype(int)
    want = []
    for q in range(0, 450, 50):
        scores = whole @ whole[q]
        best = sorted((i for i in range(450) if i != q), key=lambda i: (-scores[i], i))[:10]
        want += [(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    assert [tuple(r) for r in got] == want
    few = vectors.where("vec_id < 4")
    assert nearest(few, few, k=10).count() == 12
    assert nearest(few.limit(0), few, k=10).count() == 0
