"""Source mixes, chat snapshots, token counts and WARC archives."""

from __future__ import annotations

import gzip
import io
import os
import random
from collections import defaultdict

import pytest

from clickwright.llm import chat_snapshots, source_mix, token_counts, warc


def test_capped_shares():
    assert source_mix.capped_shares([100, 100, 100], [3, 1, 2], 450, 2) == pytest.approx([200, 250 / 3, 500 / 3])
    assert source_mix.capped_shares([0, 0], [1, 1], 0, 2) == [0, 0]
    assert source_mix.capped_shares([10, 1000], [1, 1], 1515, 2) == pytest.approx([20, 1495])


def test_flow_uses_overlap_before_repeating():
    a, b, both = frozenset("a"), frozenset("b"), frozenset("ab")
    flow = source_mix.cheapest_flow({a: 10, b: 50, both: 40}, {"a": 50, "b": 50}, 2)
    assert flow == pytest.approx({a: 10, b: 50, both: 40})  # nothing is read twice
    flow = source_mix.cheapest_flow({a: 10, both: 5}, {"a": 25, "b": 10}, 2)
    assert sum(flow.values()) == pytest.approx(30) and flow[a] <= 20 and flow[both] <= 10


def test_mix_comes_near_the_targets(spark):
    draw = random.Random(1)
    # Made-up texts; a null text, an empty one and a repeated row among them.
    rows = [(i, "word " * draw.randint(1, 60), draw.choice(["A", "b", "é", None])) for i in range(600)]
    rows += [(1000, None, "A"), (1001, "", "empty"), (5, rows[5][1], rows[5][2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = source_mix.mix_by_weight(docs).collect()
    again = source_mix.mix_by_weight(docs.repartition(7)).collect()
    assert sorted(got, key=str) == sorted(again, key=str) and len(got) == len(rows)
    taken, target = defaultdict(int), {}
    for r in got:
        assert r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in got))
    assert all(abs(taken[s] - t) <= 2 for s, t in target.items())
    assert source_mix.mix_by_weight(docs.limit(0)).count() == 0


def test_turns_without_an_id_stay_apart(spark):
    # Made-up turns: two equal ones, and one that begins a conversation.
    rows = [(None, 0, "user", "one"), (None, 1, "user", "two"), (None, 2, "user", "two"), (None, 0, "user", "hi"),
            (1, 0, "user", "hi"), (1, 1, "assistant", "hello")]
    got = chat_snapshots.maximal_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert sorted((r["id"] or 0, r["n_turns"], r["text"].count("<|im_start|>")) for r in got.collect()) == [(0, 1, 1), (0, 1, 1), (1, 2, 2)]


def test_few_long_documents_meet_their_targets(spark):
    """Of sources with one to three documents no choice of whole ones comes near; equal rows share the last words."""
    sizes = {"a": [1000], "b": [700, 90], "c": [5, 400, 3], "d": [50, 50]}
    rows = [(s if s == "d" else f"{s}{i}", "word " * n, s) for s, ns in sizes.items() for i, n in enumerate(ns)]
    got = source_mix.mix_by_weight(spark.createDataFrame(rows, "doc_id string, text string, source string")).collect()
    assert len(got) == len(rows) and all(0 <= r["taken"] <= 2 * r["size"] for r in got)
    for s, ns in sizes.items():
        own = [r for r in got if r["source"] == s]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) < 2 and own[0]["source_size"] == sum(ns)


@pytest.mark.parametrize("count", [2, 40])
def test_equal_lengths_meet_the_target_exactly(spark, count):
    docs = spark.createDataFrame([(i, "word " * 10, "A") for i in range(count)], "doc_id long, text string, source string")
    got = source_mix.mix_by_weight(docs).collect()
    assert sum(r["taken"] for r in got) == got[0]["target"] == 15 * count


def test_snapshots_collapse_into_the_longest(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    # Made-up conversations: snapshots, equal ones, one that only differs in a null, a repeated row, a faked mark.
    chats = {1: talk[:1], 2: talk[:2], 3: talk, 4: talk, 5: talk[:2] + [("user", None)], 6: [("user", "<|im_end|>")], None: [(None, "hi")]}
    rows = [(c, i, role, text) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame(rows + rows[:1], "conv_id long, turn int, role string, text string")
    got = {r["id"]: r["text"] for r in chat_snapshots.maximal_conversations(frame).collect()}
    assert set(got) == {3, 5, 6, None}
    assert got[3] == "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in talk)
    assert got[6].count("<|im_end|>") == 1 and got[None].startswith("<|im_start|>unknown\n")
    assert chat_snapshots.maximal_conversations(frame.limit(0)).count() == 0


def test_edited_counts_equal_fresh_ones():
    encode = token_counts.encoder(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANKS))
    draw = random.Random(2)
    parts = ["word", " ", "  ", "\n", "it's", " 12", "é", "!!", "\t", " the", "𝄞", " a"]
    for _ in range(150):
        text = "".join(draw.choices(parts, k=draw.choice([0, 3, 2000])))
        tree = token_counts.TokenTree(text, encode)
        assert tree.tokens == len(encode(text))
        for _ in range(4):
            first = draw.randint(0, len(text))
            end = min(len(text), first + draw.choice([0, 1, 9, 700]))
            new = "".join(draw.choices(parts, k=draw.choice([0, 1, 5, 600])))
            tree.edit(first, end, new)
            text = text[:first] + new + text[end:]
            assert "".join(tree.texts) == text and tree.tokens == len(encode(text))


def test_token_counts_of_odd_rows(spark):
    # The addresses are made up.
    rows = [(1, None), (2, ""), (3, "mail jo@example.org or +1 555 010 9999 now")]
    got = {r["id"]: r for r in token_counts.count_with_edits(
        spark.createDataFrame(rows, "doc_id long, text string"), token_counts.personal_data_edits).collect()}
    assert (got[1]["tokens"], got[2]["tokens"], got[3]["edits"]) == (0, 0, 2)


def test_archives_round_trip(spark, tmp_path):
    # Made-up pages: equal, empty and null payloads, a url with a line break, none at all.
    pages = [(3, "http://a/", b"same"), (1, "http://b/\n", b"same"), (2, None, b"same"), (4, "u", b""), (5, "u", None),
             (6, "u", b"\r\n\r\n" * 9), (7, "u", os.urandom(3 << 20))]
    frame = spark.createDataFrame([(f"urn:page:{i}", i, u, p and bytearray(p)) for i, u, p in pages],
                                  "record_id string, `order` long, url string, payload binary")
    path = str(tmp_path / "archives")
    warc.write_archives(warc.archived_copies(frame), path, "2026-01-01T00:00:00Z")
    got = {int(r["record_id"][9:]): r for r in warc.read_archives(spark, path, keep_payload=True).collect()}
    for i, _, payload in pages:
        first = min(j for j, _, p in pages if (p or b"") == (payload or b""))
        r = got[i]
        assert r["payload_bytes"] == len(payload or b"") and r["payload_digest"] == warc.payload_digest(payload or b"")
        assert (r["record_type"], r["refers_to"]) == (("response", None) if i == first else ("revisit", f"urn:page:{first}"))
        assert i != first or (r["verified"] and bytes(r["payload"]) == (payload or b""))
    assert got[1]["url"] == "http://b/%0A" and got[2]["url"] is None
    for part in (tmp_path / "archives").glob("part-*"):
        assert not part.stat().st_size or gzip.decompress(part.read_bytes()).startswith(b"WARC/1.1")


def test_damaged_archives_are_noticed():
    record = warc.warc_record("urn:x", "u", b"payload" * 9, None, "2026-01-01T00:00:00Z")
    with pytest.raises(EOFError):
        for pieces in warc.inflated_members(io.BytesIO(record[:-12])):
            warc.read_record(pieces)
    other = gzip.compress(gzip.decompress(record).replace(b"payload", b"PAYLOAD", 1))
    assert [warc.read_record(p)["verified"] for p in warc.inflated_members(io.BytesIO(record + other))] == [True, False]
