"""Byte-level BPE, the conversation trie and the filter audit against plain
versions of what they compute. All rows are made up for the tests."""

import base64
import hashlib
import os
import random
import re
from collections import Counter
from itertools import permutations

import pytest
import tiktoken
from pyspark.sql import functions as F

from encore.llm import audit, byte_pairs, conversations

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
ODD = ["", None, " ", "\n\n  x", "a", "it's IT'S 's", "aaaaaaaaaaaaaaaaa", "日本語 😀 текст é́", "<|endoftext|>", "\0\x1c x", "12345 6 ²", "ab" * 20_000, "word " * 20_000]


def library():
    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(t): int(k) for t, k in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    draw = random.Random(8)
    signs = ["ab", "aA 1.\n", "eéü日😀 \t", "the ing", "=-_ ", "".join(map(chr, range(32, 127)))]
    texts = ODD + ["".join(draw.choices(draw.choice(signs), k=draw.randint(1, 60))) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    tokens, known = byte_pairs.read_ranks(RANKS), library()
    rows = byte_pairs.encoded_bytes(docs, tokens).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.ids == known.encode_ordinary(text) and bytes(r.bytes) == text.encode()
    assert byte_pairs.encoded_bytes(docs.limit(0), tokens).count() == 0


def test_merges_of_a_small_vocabulary_equal_the_library():
    """Few merges that overlap much, on all short texts."""
    tokens = [bytes([b]) for b in range(256)] + [b"ab", b"aa", b"ba", b"aab", b"abab", b"aaaa"]
    known = tiktoken.Encoding("own", pat_str=r"(?s:.+)", mergeable_ranks={t: k for k, t in enumerate(tokens)}, special_tokens={})
    encoder = byte_pairs.ByteEncoder(tokens, r"(?s:.+)")
    for k in range(2, 1 << 12):
        text = bin(k)[3:].replace("0", "a").replace("1", "b")
        assert encoder.encode(text).tolist() == known.encode_ordinary(text)


def plain_trie(texts):
    """Rows of the trie of ``{conv_id: [(role, text), ...]}`` from a list of
    members for every sequence."""
    members = {}
    for c, turns in texts.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    below = lambda n: [m for m in members if m[:len(n)] == n]
    children = Counter(n[:-1] for n in members if n)
    again = {n: (len(m) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0 for n, m in members.items()}
    ends = {n: ",".join(str(c) for c in sorted(m) if len(texts[c]) == len(n)) for n, m in members.items()}
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children[n], sum(not children[b] for b in below(n)),
             sum(again[b] for b in below(n)), hashlib.sha256(ends[n].encode()).hexdigest()) for n, m in members.items()}


@pytest.mark.parametrize("batch", [7, 10_000])
def test_trie_equals_lists_of_members(spark, monkeypatch, batch):
    monkeypatch.setattr(conversations, "IDS_AT_ONCE", 5)
    draw = random.Random(9)
    texts = {c * 3: [(draw.choice(["user", "bot", ""]), draw.choice(["", "a b", "a b c", "b"])) for _ in range(draw.choice([1, 2, 3, 9]))]
             for c in range(150)}
    texts |= {c: [("user", "hot one")] * 40 for c in range(1000, 1040)} | {2000: [("user", "hot one")] * 45, 2001: [("user", "hot one")] * 3}
    rows = [(c, None if k == 0 else k, r or None, t or None, 1, b"") for c, turns in texts.items() for k, (r, t) in enumerate(turns)]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, first long, path binary")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        turns = conversations.conversation_turns(table)
        got = [tuple(r) for r in conversations.prefix_nodes(turns).collect()]
        bare = turns.where("conv_id = 2001").select("conv_id", F.slice("turns", 1, 0).alias("turns"))
        assert [tuple(r)[:7] for r in conversations.prefix_nodes(bare).collect()] == [(2001, 0, None, 1, 0, 1, 0)]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(set(got)) and set(got) == plain_trie(texts)
    assert conversations.prefix_nodes(turns.limit(0)).count() == 0


def test_fat_search_finds_the_deepest_node():
    trie = conversations.PrefixTrie(b"")
    draw, known = random.Random(10), {""}
    keys = lambda s: [s[:d].encode() for d in range(len(s) + 1)]
    for _ in range(400):
        s = "".join(draw.choices("ab", k=draw.randint(0, 30)))
        trie.insert(keys(s), [0] * (len(s) + 1))
        depths = {n.keys[n.depth].decode() for n in trie.nodes}
        x = "".join(draw.choices("ab", k=draw.randint(0, 30)))
        assert trie.deepest(keys(x)).depth == max(len(d) for d in depths if x.startswith(d))
        known.add(s)
    assert known <= depths


def plain_audit(rows):
    """Apply the filters one after another, for every part and order."""
    out = {}
    for part in {r["part"] or "" for r in rows}:
        own = [r for r in rows if (r["part"] or "") == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [r for r in left if r[f]]
                fail = [r for r in own if r[f]]
                left = [r for r in left if not r[f]]
                shapley[f] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), len(fail) - len(gone), sum(not any(r[g] for g in "ABCDE" if g != f) for r in fail),
                                                   sum(bool(r["good"]) for r in gone), sum(bool(r["toxic"]) for r in gone)]
        for order in permutations("ABCDE"):
            for step, f in enumerate(order, 1):
                out[part, "".join(order), step].append(shapley[f])
    return out


def test_audit_equals_applying_the_filters(spark):
    draw = random.Random(11)
    rows = [{"part": draw.choice(["en", "de", None, ""]), **{f: draw.random() < 0.4 for f in "ABCDE"},
             "good": draw.choice([True, False, None]), "toxic": draw.random() < 0.2, "n": 1, "cell": "x"} for _ in range(300)]
    rows.append(dict.fromkeys(rows[0]) | {"part": "only nulls"})
    schema = "part string, A boolean, B boolean, C boolean, D boolean, E boolean, good boolean, toxic boolean, n long, cell string"
    facts = spark.createDataFrame(rows, schema)
    got = {tuple(r)[:3]: list(r)[3:] for r in audit.filter_audit(facts, list("ABCDE")).collect()}
    assert got == plain_audit(rows) and len(got) == 4 * 600
    assert audit.filter_audit(facts.limit(0), list("ABCDE")).count() == 0


def test_text_rules_and_repeated_texts(spark):
    many = " ".join(f"w{k}" for k in range(200))
    texts = [many, " ".join(["a b"] * 100), many + " " + "X" * 40, many + " {|}", None, "", "  x", many, many]
    rows = spark.createDataFrame([(None if k == 8 else k, t, None) for k, t in enumerate(texts)], "doc_id long, text string, first long").repartition(3)
    marks = {n: c.alias(n) for n, c in audit.text_filters(F.col("text")).items()}
    facts = audit.with_repeated(rows.select("*", *marks.values()), "E")
    got = {r.doc_id: "".join(f for f in "ABCDE" if r[f]) for r in facts.collect()}
    assert got == {0: "", 1: "B", 2: "C", 3: "D", 4: "A", 5: "AE", 6: "A", 7: "E", None: ""}
