"""Token alignment against a plain Python version that encodes whole texts.

All texts are made up for the tests.
"""

import collections
import hashlib
import os
import random

import sentencepiece
from tokenizers import Tokenizer

from cartwheel.llm.alignment import align_tokens

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, part int, pairs string, source string"


def expected(texts):
    a_model = Tokenizer.from_file(BYTE_BPE)
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}

    def b_bytes(i):
        piece = b_model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()

    grouped, seen = [], collections.Counter()
    for text in texts:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_model.encode(text or "")
        sides = [[(i, bytes(byte_of[c] for c in a_model.id_to_token(i))) for i in a], [(i, b_bytes(i)) for i in b]]
        groups = []
        if text and all(b"".join(x for _, x in side) == (" " + text).encode() for side in sides):
            ends = []
            for side in sides:
                at, places = 0, {}
                for i, data in side:
                    at += len(data)
                    places[at] = i
                ends.append(places)
            held = [[], []]
            marks = sorted(ends[0].keys() | ends[1].keys())
            for mark in marks:
                for side, places in zip(held, ends):
                    if mark in places:
                        side.append(places[mark])
                if mark in ends[0] and mark in ends[1]:
                    groups.append(held)
                    held = [[], []]
        grouped.append(groups)
        seen.update({(a, b) for g in groups for a in g[0] for b in g[1]})
    most = collections.Counter()
    for (a, _), n in seen.items():
        most[a] = max(most[a], n)
    rows = []
    for groups in grouped:
        links = [(a, b) for g in groups for a in g[0] for b in g[1]]
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        rows.append((
            sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
            sum(seen[x] == most[x[0]] for x in links), sum(seen[x] for x in links),
            hashlib.sha256(written.encode()).hexdigest() if written else ""))
    return rows


def odd_texts():
    pick = random.Random(5)
    marks = ["a", "é", " ", "  ", "\n", "\r\n", "\t", "\x1c", "\xa0", chr(0x3000), chr(0x2003), "空白", "'s", "12", "!?", "\0",
             "<0x0A>", "<s>", "<|endoftext|>", "the", " of", "ing", "🙂", "ﬁ", "e" + chr(0x301), "}\r"]
    texts = ["".join(pick.choices(marks, k=pick.randint(1, 30))) for _ in range(400)]
    return texts + [
        None, "", " ", "\n", "▁", "a▁b and more", "words and ▁ marks", "long " * 20_000, "x" * 3000,
        "The menu lists soup, bread and tea.\nThe menu lists soup.", "The menu lists soup, bread and tea."]


def test_alignment_equals_a_plain_version(spark):
    texts = odd_texts()
    rows = [(i, t, 1, "x", "y") for i, t in enumerate(texts)]
    # Three partitions, so that counts are added up over several parts.
    found = align_tokens(spark.createDataFrame(rows, SCHEMA).repartition(3), BYTE_BPE, PIECES).collect()
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in found}
    assert len(found) == len(texts)
    for i, want in enumerate(expected(texts)):
        assert got[i] == want, texts[i][:80]


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two", 1, "x", "y")] * 2 + [(7, None, 1, "x", "y")], SCHEMA)
    found = align_tokens(docs, BYTE_BPE, PIECES).collect()
    assert sorted((r.doc_id or 0, r.count_sum) for r in found) == [(0, 4), (0, 4), (7, 0)]
    assert align_tokens(docs.where("false"), BYTE_BPE, PIECES).collect() == []
