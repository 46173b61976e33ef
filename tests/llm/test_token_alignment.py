"""Token alignment against a plain version that compares all token ends. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from encore.llm import token_alignment
from encore.llm.token_alignment import Aligner, align_tokens, alignment_report

from tests.llm.rows import documents, words

PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_OF = {chr(b): b for b in PRINTED} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in PRINTED)}


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _texts():
    rng = random.Random(3)
    parts = ["a", "The", " ", "  ", "\n", "\t", "12", "'s", "<|endoftext|>", "<s>", "été", "日本語", "　", "\xa0", "😀", "é", "\x00", ".", "-tion"]
    mixed = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 60))) for _ in range(150)]
    return [None, "", " ", "a ▁ b", words(20_000, 1), "x" * 20_000, "the same words " * 50, "Hello world", "Hello world", *mixed]


def _plain(texts, files):
    """Groups and links of every text, from the byte at which each token ends."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    out = []
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        parts_a = [bytes(BYTE_OF[c] for c in first.id_to_token(t)) for t in a]
        parts_b = [bytes([int(p[3:5], 16)]) if second.is_byte(t) else p.replace("▁", " ").encode() for t, p in zip(b, map(second.id_to_piece, b))]
        if not text or b"".join(parts_a) != f" {text}".encode() or b"".join(parts_b) != f" {text}".encode():
            out.append(([], [], [], []))
            continue
        ends = [{sum(map(len, parts[: i + 1])): i for i in range(len(parts))} if len(parts) < 500 else _ends(parts) for parts in (parts_a, parts_b)]
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            i_end, j_end = ends[0][end] + 1, ends[1][end] + 1
            groups.append(",".join(map(str, a[i:i_end])) + "|" + ",".join(map(str, b[j:j_end])))
            links.append((a[i_end - 1], b[j_end - 1]))
            i, j = i_end, j_end
        out.append((a, b, groups, links))
    return out


def _ends(parts):
    out, end = {}, 0
    for i, part in enumerate(parts):
        end += len(part)
        out[end] = i
    return out


def test_report_equals_a_plain_version(spark, files):
    texts = _texts()
    got = {r["doc_id"]: list(r)[1:] for r in alignment_report(documents(spark, texts).repartition(5), *files).collect()}
    plain = _plain(texts, files)
    count = Counter(link for *_, links in plain for link in links)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    for i, (a, b, groups, links) in enumerate(plain):
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        best = sum(count[link] == most[link[1]] for link in links)
        assert got[i] == [len(a), len(b), len(groups), len(links), best, sum(count[link] for link in links), digest], texts[i]
    assert len(got) == len(texts) and sum(not a for a, *_ in plain) == 3


def test_groups_and_links_are_written_out(spark, files):
    texts = ["Hello world", None]
    rows = {r["id"]: r for r in align_tokens(documents(spark, texts), *files).collect()}
    (_, _, groups, links), _ = _plain(texts, files)
    assert rows[0]["groups"] == ";".join(groups) and [(x >> 32, x & 0xFFFFFFFF) for x in rows[0]["links"]] == links
    assert rows[1]["groups"] == "" and rows[1]["links"] == []


def test_forgetting_windows_changes_nothing(files, monkeypatch):
    monkeypatch.setattr(token_alignment, "REMEMBERED_WINDOWS", 5)
    aligner, texts = Aligner(*files), _texts()
    groups = [aligner.align([t])[2][0] for t in texts]
    assert groups == [";".join(g) for _, _, g, _ in _plain(texts, files)]


def test_empty_tables_and_texts(spark, files):
    docs = documents(spark, [None, ""])
    assert [list(r)[1:] for r in alignment_report(docs, *files).collect()] == [[0] * 6 + [""]] * 2
    assert alignment_report(docs.limit(0), *files).count() == 0
