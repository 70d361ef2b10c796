"""Encoding, alignment and repair against plain versions of the same task."""

import hashlib
import heapq
from collections import Counter

import numpy as np
import pytest

from staymart.llm import blocks, byte_pairs, common, conversation_repair, token_alignment, tokens
from staymart.llm.tokens import BYTE_BPE, BYTE_RANKS, PIECE_BPE, WORD_BPE, encoder, piece_encoder, tokenizer_file

# Made up for these tests: contractions, runs of white space, several scripts, names of special tokens.
ODD_TEXTS = [None, "", " ", "  two  spaces  ", "It's we'll THEY'RE x's", "a\n\n b\t\tc\r\nd ", "Été Straße, 中文 \U0001f600!",
             "<|endoftext|> and <s> are text", "▁ piece mark", "\xa0no break wide", "12345 6.78e9 ***", "word " * 5000, "a" * 3000, "same", "same"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(None if i == 3 else 7 if i in (13, 14) else i, text, i, "x", "y") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, block int, ids string, item string").repartition(3)


def test_ids_equal_those_of_whole_texts_and_decode_to_them(spark, odd_docs):
    import tiktoken

    ranks = tokenizer_file(BYTE_RANKS)
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(ranks), special_tokens={})
    rows = byte_pairs.decode(byte_pairs.encode(odd_docs, ranks), ranks).collect()
    assert Counter((row.doc_id, tuple(row.ids), bytes(row.content)) for row in rows) == Counter(
        (None if i == 3 else 7 if i in (13, 14) else i, tuple(plain.encode_ordinary(text or "")), (text or "").encode())
        for i, text in enumerate(ODD_TEXTS))
    assert byte_pairs.encode(odd_docs.limit(0), ranks).count() == 0


def test_an_unknown_id_cannot_be_decoded(spark):
    ranks = tokenizer_file(BYTE_RANKS)
    tokens = spark.createDataFrame([(1, ranks, [10_000_000])], byte_pairs.TOKENS)
    with pytest.raises(Exception, match="unknown token id"):
        byte_pairs.decode(tokens, ranks).collect()


def test_rows_keep_their_items_when_a_block_is_full(spark):
    df = spark.createDataFrame([(i, list(range(i))) for i in range(20)], "doc_id long, items array<long>").coalesce(1)
    rows = {}
    for block in blocks.in_blocks(df, "items", most=30).collect():
        codes, items, at = blocks.unpacked(block.codes), np.array(block["items"]), 0
        assert block.times == np.bincount(codes, minlength=len(items)).tolist()
        for row, size in zip(block["rows"], block.sizes):
            rows[row.doc_id] = items[codes[at:at + size]].tolist() if size else []
            at += size
    assert rows == {i: list(range(i)) for i in range(20)}


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_word_by_word_encoding_gives_the_ids_of_the_library(name):
    from tokenizers import Tokenizer

    texts = [text or "" for text in ODD_TEXTS]
    whole = Tokenizer.from_file(tokenizer_file(name))
    for plain in (False, True):
        whole.encode_special_tokens = plain
        expected = [np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
        assert encoder(tokenizer_file(name), plain).encode(texts) == expected


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_plain_words_are_merged_without_the_whole_tokenizer(name):
    encode = tokens.WordEncoder(tokenizer_file(name))
    keys = ["word", "Word,", "word$$$", "Stra\xDFe.###"] + ([] if encode.drops_space else ["\nWord", "\nword&&&"])
    assert encode.merges_alone
    assert [encode._merged(key) for key in keys] == [encode._ids(encode._written(key)) for key in keys]
    assert [encode._merged(key) for key in ("", "it's", "a1", "\u4E2D", "<s>")] == [None] * 5


def test_many_new_words_are_merged_as_one_string():
    encode = tokens.WordEncoder(tokenizer_file(BYTE_BPE))
    keys = [line + word + marks for line in ("", "\n") for word in ("a", "Word", "Stra\xDFe", "\xAA\xB5\xBA", "\xFF\xC9t\xE9", "x" * 300)
            for marks in ("", ".", '",', *tokens.MARKS, "###", "$%&*")] * 12
    assert len(keys) > 2 * tokens.WORDS_AT_ONCE
    assert all(map(tokens.PLAIN_WORD.fullmatch, keys))
    assert encode._merged_together(keys) == [encode._ids(encode._written(key)) for key in keys]
    assert not any(map(tokens.PLAIN_WORD.fullmatch, ("", "\n", "it's", "a1", "\xD7", "\u4E2D", "<s>", "\0a")))


def test_many_words_with_marked_ends_are_merged_as_one_string():
    encode = tokens.WordEncoder(tokenizer_file(WORD_BPE))
    keys = [word + marks for word in ("a", "Word", "Stra\xDFe", "\xAA\xB5\xBA", "\xFF\xC9t\xE9", "x" * 300)
            for marks in ("", ".", '",', *tokens.MARKS, "###", "$%&*")] * 20
    assert len(keys) > 2 * tokens.WORDS_AT_ONCE
    assert encode._merged_together(keys) == [encode._ids(key) for key in keys]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_texts_with_runs_of_white_space_are_encoded_word_by_word(name):
    encode = tokens.WordEncoder(tokenizer_file(name))
    # Made up for this test: blank lines, indents, wide spaces and a letter whose last byte is that of a wide space.
    texts = ["One two\n\n  three\tfour \n five", "\xE0 la\u3000 carte\xA0\n six  ", "", " \n ", "\0 \0seven"]
    assert encode.encode(texts) == [encode._ids(text) for text in texts]
    assert {" two", "\n\n  three\tfour", " \n five", " la\u3000 carte\xA0\n six"} <= set(encode.known)


def test_tokens_over_word_borders_are_found():
    over = ["a b", "a ", "a.", "\xE9,", "\nA", "\n\xE9", ". ", "*\n"]
    within = [" a", " .", "\n", "\n\n", "\n\xA0", "...", "ab", "\xE9t", "\u2026."]
    assert [bool(tokens.OVER_BORDER.search(token.encode())) for token in over + within] == [True] * len(over) + [False] * len(within)


def test_encoders_of_one_worker_share_the_memory_for_words(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 100_000)
    monkeypatch.setattr(common, "_remembered", {})
    encoders = [encoder(tokenizer_file(BYTE_BPE)), piece_encoder(tokenizer_file(PIECE_BPE))]
    most = [0, 0]
    for at in range(0, 3000, 50):
        for k, encode in enumerate(encoders):
            encode.encode([f" made{i}up" for i in range(at, at + 50)])
            most[k] = max(most[k], encode.known.held)
    assert max(most) < 70_000


def test_python_workers_get_small_batches_of_long_rows(spark):
    import pyarrow as pa

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    usual = spark.conf.get(common.BATCH_SETTING)
    rows = spark.range(0, 4000, 1, 1).selectExpr("repeat('x', 10000) AS text")
    found = common.saved(rows.mapInArrow(sizes, "size long"), "sizes").collect()
    assert len(found) > 1 and max(row.size for row in found) < 2 * common.BATCH_BYTES
    assert spark.conf.get(common.BATCH_SETTING) == usual


def aligned_by_dictionary(text, first, second, a_bytes, b_bytes):
    """(ids of A, ids of B, groups, links) from dictionaries of end offsets."""
    if not text:
        return [], [], [], []
    a = np.frombuffer(first.encode([" " + text])[0], "<u4").tolist()
    b = second.model.encode(text)
    if not b"".join(a_bytes[i] for i in a) == b"".join(b_bytes[i] for i in b) == (" " + text).encode():
        return [], [], [], []
    ends_a = dict(zip(np.cumsum([len(a_bytes[i]) for i in a]).tolist(), a))
    ends_b = dict(zip(np.cumsum([len(b_bytes[i]) for i in b]).tolist(), b))
    groups, links, now = [], [], ([], [])
    for end in sorted(ends_a.keys() | ends_b.keys()):
        for held, ends in zip(now, (ends_a, ends_b)):
            held += [ends[end]] if end in ends else []
        if end in ends_a and end in ends_b:
            groups.append("|".join(",".join(map(str, held)) for held in now))
            links.append((ends_a[end], ends_b[end]))
            now = ([], [])
    return a, b, groups, links


def test_alignment_equals_a_comparison_of_end_offsets(spark, odd_docs):
    a_file, b_file = tokenizer_file(BYTE_BPE), tokenizer_file(PIECE_BPE)
    first, second = encoder(a_file, plain=True), piece_encoder(b_file)
    a_bytes, b_bytes = first.token_bytes(), second.token_bytes()
    plain = [aligned_by_dictionary(text, first, second, a_bytes, b_bytes) for text in ODD_TEXTS]
    assert not plain[8][0] and plain[4][0]
    counts = Counter(link for *_, links in plain for link in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    expected = Counter((len(a), len(b), len(groups), ";".join(groups), len(links), sum(counts[link] == highest[link[1]] for link in links),
                        sum(counts[link] for link in links)) for a, b, groups, links in plain)
    scored = token_alignment.score_links(token_alignment.align(odd_docs, a_file, b_file))
    assert Counter(tuple(row) for row in scored.select("n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum").collect()) == expected
    assert token_alignment.score_links(token_alignment.align(odd_docs.limit(0), a_file, b_file)).count() == 0


def cheapest(rows):
    """(cost, edits, repaired turns) by a shortest-path search over rows and states."""
    seen, faults = set(), []
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        faults.append("b" if not body else "d" if (role, text) in seen else "-" if body[-1] in ".!?" else "t")
        seen.add((role, text))
    heap, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, edits, i, state, out = heapq.heappop(heap)
        if i == len(rows) and state in (0, 3):
            return cost, edits, out
        if (i, state) in done:
            continue
        done.add((i, state))
        due, name = (3, "assistant") if state == 2 else (2, "user")
        heapq.heappush(heap, (cost + 2, edits + "I", i, due, (*out, name + ":")))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, state, out))
            if faults[i] in "t-":
                worse = cost + (faults[i] == "t")
                heapq.heappush(heap, (worse + 2, edits + "R", i + 1, due, (*out, f"{name}:{text}")))
                if role[:1] == name[0] or role[:1] == "s" and state == 0:
                    heapq.heappush(heap, (worse, edits + "K", i + 1, due if role[:1] == name[0] else 1, (*out, f"{role}:{text}")))


def test_repairs_are_the_cheapest_and_first_in_the_alphabet(spark):
    rng = np.random.default_rng(5)
    # Made-up turns with every kind of fault; conversation 0 spans several segments and 1 has no turn numbers.
    roles, said = ["system", "user", "assistant", "assistant", "user", "tool", None, ""], ["Yes.", "No", "", " ", "Why?", "Well...", None]
    rows = [(conv, None if conv == 1 else int(turn), roles[rng.integers(8)], f"{said[k]}{turn}." if k == 4 else said[k])
            for conv, n in enumerate([700, 12, *rng.integers(1, 12, 150)]) for turn in range(n) for k in [rng.integers(7) if conv else 4]]
    df = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, segment string")
    by_conversation = {}
    for conv, turn, role, text in rows:
        by_conversation.setdefault(conv, []).append((-1 if turn is None else turn, " " if role is None else role, " " if text is None else text))
    expected = {}
    for conv, turns in by_conversation.items():
        cost, edits, out = cheapest(sorted(turns))
        expected[conv] = (cost, edits, hashlib.sha256("\n".join(out).encode()).hexdigest())
    repaired = conversation_repair.summarise(conversation_repair.repair(df))
    assert {row.conv_id: (row.cost, row.audit, row.repaired_sha256) for row in repaired.collect()} == expected
    assert conversation_repair.summarise(conversation_repair.repair(df.limit(0))).count() == 0


def test_faults_are_counted_across_segments(spark):
    rows = [(None, 1, "user", "Hello."), (None, 5, "user", "Hello."), (None, 5, "assistant", "And"), (None, 600, "user", "Bye.")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    row = conversation_repair.summarise(conversation_repair.repair(df)).first()
    assert row[:6] == (None, 597, 0, 1, 1, 1)
