"""Archives, conversations, token counts and packing: exact round trips."""

import os
import zlib

import numpy as np
import pytest

from riskgrid.llm import packing, piece_counts, threads, warc


def folder():
    return os.environ["TOKENIZER_DIR"]


def test_archives_give_back_every_payload(spark, table, tmp_path):
    long = "WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 900 + "é"
    pages = [(1, "http://a b/", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", long), (6, "u", "\r\n\r\nWARC/1.1\r\n"), (None, "u", "x")]
    warc.write_archives(table(pages, "page_id long, url string, html string"), f"{tmp_path}/w", segment=1000)
    got = {r["page_id"]: r for r in warc.read_captures(spark, f"{tmp_path}/w").collect()}
    assert len(got) == 7 and all(r["complete"] for r in got.values())
    assert {k for k, r in got.items() if r["type"] == "revisit"} == {"1", "3"}
    for page_id, _, html in pages:
        r = got[None if page_id is None else str(page_id)]
        assert r["digest"] == warc.sha1((html or "").encode())
        assert r["type"] == "revisit" or bytes(r["payload"]) == (html or "").encode()


def test_broken_framing():
    assert warc.unchunked(warc.chunked(b"abc" * 9999)) == b"abc" * 9999
    assert warc.unchunked(b"5\r\nab") is None and warc.unchunked(b"zz\r\n") is None and warc.unchunked(b"") is None


def test_rewrapped_quotation(table):
    # Made-up messages; the mail client broke the lines of the quotation elsewhere, and quotes from within a sentence.
    rows = [(1, 0, "user", "The oven is cold. It has been cold since\nTuesday, I think.\n\nWhat now?"),
            (1, 1, "assistant", "Which oven?"),
            (1, 2, "assistant", "> oven is cold. It has been\n>   cold since Tuesday, I\n> think.\nCall somebody."),
            (1, 3, "user", "> cold since Tuesday, I\n\n> think. What now?\nNo.")]
    out = {r["turn"]: r for r in threads.link_quotes(table(rows, "conv_id int, turn int, role string, text string")).collect()}
    assert (out[2]["reply_to"], out[2]["text"]) == (0, "Call somebody.") and out[1]["reply_to"] is None
    assert out[3]["reply_to"] == 0      # by its last sentence


def test_threads_from_quotes(table):
    # Made-up messages; the fourth quotes the second, which quotes the first.
    rows = [(1, 0, "user", "How do I bake bread?"), (1, 1, "assistant", "> How do I bake  BREAD?\n\nSlowly."), (1, 2, "user", "Other topic"),
            (1, 3, "user", ">> How do I bake bread?\n> Slowly.\nHow slowly?"), (1, 4, "user", "> never written\nHm"), (2, 0, "user", None),
            (2, 1, "user", "> How do I bake bread?"), (None, 1, None, "> x")]
    out = {(r["conv_id"], r["turn"]): r for r in threads.thread_messages(table(rows, "conv_id int, turn int, role string, text string")).collect()}
    assert (out[1, 3]["reply_to"], out[1, 3]["thread"], out[1, 3]["depth"], out[1, 3]["text"]) == (1, 0, 2, "How slowly?")
    assert out[1, 1]["text"] == "Slowly." and out[1, 4]["reply_to"] is None and out[1, 2]["thread"] == 2
    assert out[2, 0]["text"] is None and out[2, 1]["reply_to"] is None and out[None, 1]["text"] == ""


def test_long_reply_chain(table):
    rows = [(1, i, "user", (f"> line {i - 1}\n" if i else "") + f"line {i}") for i in range(40)]
    out = threads.thread_messages(table(rows, "conv_id int, turn int, role string, text string")).collect()
    assert all(r["thread"] == 0 and r["depth"] == r["turn"] for r in out)


def test_piece_counts_equal_the_library(table):
    import sentencepiece

    path = os.path.join(folder(), "piece_bpe_32k.model")
    texts = ["", None, " ", "a  b   c", "Der Fluß fließt.\n\n\t漢字 ア", "ab" * 900, " " * 40 + "x" + " " * 33, "<s>▁▁a", "the cat sat on the mat " * 300]
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    out = piece_counts.count_pieces(table(list(enumerate(texts)), "id int, text string"), path)
    assert {r["id"]: r["n_tokens"] for r in out.collect()} == {i: len(model.encode(t or "")) for i, t in enumerate(texts)}


def test_packing_places_every_token_once(table, monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(folder(), "byte_bpe_50k.json")
    rng = np.random.default_rng(3)
    texts = [None, "", " lead", "a <|endoftext|> b", "x \n y  z "] + ["some words here " * int(n) for n in rng.integers(1, 90, 120)]
    docs = table(list(enumerate(texts)), "doc_id int, text string")
    rows = [r.asDict() for r in packing.pack_documents(docs, path, capacity=64).collect()]
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["start"] for r in pieces] == [sum(q["length"] for q in pieces[:k]) for k in range(len(pieces))]
        assert all(zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) == r["ids_crc32"] for r in pieces)
        assert sum(r["length"] for r in pieces) == len(ids)
    fill: dict = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == fill.get(r["sequence_id"], 0)
        fill[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(fill.values()) <= 64 and len(fill) <= 1.02 * sum(fill.values()) / 64 + 1


@pytest.mark.parametrize("seed", range(3))
def test_crossover_keeps_every_piece(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, 100, 300)
    everything, nothing = np.arange(300), np.full(300, -1)
    mother = packing.best_fit(lengths, everything, nothing, 100)
    father = packing.best_fit(lengths, everything[::2], np.where(everything % 2, everything, -1), 100)
    child = packing.crossover(lengths, mother, father, 100, rng)
    assert (child >= 0).all() and np.bincount(child, lengths).max() <= 100
