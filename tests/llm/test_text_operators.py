"""Text operators against brute force, on rows made up for the tests."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from staymart.llm import (chat, decontamination, licenses, line_dedup, near_duplicates, packing, personal_data, quality,
                          token_files, toxicity)
from staymart.llm.tokens import BYTE_BPE, WORD_BPE, tokenizer_file

DOCS = "doc_id long, text string, digest int, part string"  # the last two names also occur inside operators
WORDS = [a + b for a in "ka lo mi ne pu ra si to".split() for b in "ban del fir gom hus jen".split()]
ODD = [(None, "no id here"), (7, None), (8, ""), (9, " \n\t "), (10, "word"), (10, "word"), (11, "ÀÉ 😀 ß\r\nx  y"), (12, "a" * 30_000)]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def rare(seed, n):
    return " ".join(random.Random(seed).choices([a + b + c for a in WORDS for b in WORDS for c in ("", "s")], k=n))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def reference_ids(name, text, end):
    ids = Tokenizer.from_file(tokenizer_file(name)).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end], "<u4").tobytes()


def test_token_files_give_back_every_document_and_read_only_what_is_asked(spark, tmp_path, empty):
    rows = ODD + [(k, prose(k, 50)) for k in range(20, 40)]
    files = token_files.write_token_files(frame(spark, rows), str(tmp_path), tokenizer_file(BYTE_BPE))
    back = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert sorted((r.doc_id or 0, bytes(r.ids)) for r in back) == sorted((i or 0, reference_ids(BYTE_BPE, t, 0)) for i, t in rows)
    assert [r.start for r in back] == [sum(r.n_tokens for r in back[:k]) for k in range(len(back))]
    assert [r.doc_id for r in token_files.read_token_files(files, [25]).collect()] == [25]
    assert token_files.write_token_files(empty, str(tmp_path / "none"), tokenizer_file(BYTE_BPE)).count() == 0


def test_only_the_frames_of_a_document_are_decompressed_and_damage_is_found(tmp_path):
    path = tmp_path / "tokens.zst"
    writer = token_files.TokenFileWriter(open(path, "wb"), 2)
    parts = [np.random.default_rng(k).integers(0, 50_000, 400_000).astype("<u4").tobytes() for k in range(4)]
    for k, ids in enumerate(parts):
        writer.add(k, ids)
    writer.close()
    files, local = token_files.file_system(str(path))
    reader = token_files.TokenFileReader(files.open_input_file(local))
    assert reader.ids(2) == parts[2] and reader.frames_read < len(reader.checksums)
    damaged = bytearray(path.read_bytes())
    damaged[1000] ^= 1
    path.write_bytes(damaged)
    with pytest.raises(Exception):
        token_files.TokenFileReader(files.open_input_file(local)).ids(0)


def test_packing_places_every_piece_without_gaps(spark, empty):
    rows = ODD + [(k, prose(k, 5 + 37 * k % 900)) for k in range(20, 120)]
    got = packing.pack(frame(spark, rows), tokenizer_file(WORD_BPE), size=256).toPandas()
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all() and sequence.length.sum() <= 256
    ids = reference_ids(WORD_BPE, rows[-1][1], 1)
    mine = got[got.doc_id == 119].sort_values("start")
    assert [zlib.crc32(ids[4 * s:4 * (s + n)]) for s, n in zip(mine.start, mine.length)] == mine.ids_crc32.tolist()
    assert got.length.sum() > 0.95 * 256 * got.sequence_id.nunique()
    assert packing.pack(empty, tokenizer_file(WORD_BPE)).count() == 0


@pytest.mark.parametrize("counts, sequences", [({100: 10_000}, 500), ({100: 10_003, 48: 500}, 501), ({2048: 3, 1: 1}, 4), ({}, 0)])
def test_equal_pieces_share_sequences(counts, sequences):
    patterns = packing.place_lengths(counts)
    assert sum(n for _, n in patterns) == sequences and all(sum(pattern) <= 2048 for pattern, _ in patterns)
    assert {length: sum(pattern.count(length) * n for pattern, n in patterns) for length in counts} == counts


def test_near_duplicates_match_all_pairs(spark, empty):
    base = prose(1, 200).split()
    rows = ODD + [(k, prose(k, 120)) for k in range(20, 60)]
    for k in range(100, 160):  # copies with up to a dozen changed words, so that only some pairs are close enough
        copy = list(base)
        for at in random.Random(k).sample(range(200), k % 13):
            copy[at] = f"w{k}x{at}"
        rows.append((k, " ".join(copy)))
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(frame(spark, rows)).collect()}
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^ \t-\r]+", text or "")
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    part = {i: i for i in sets}
    known = [i for i in sets if i is not None and sets[i]]
    for _ in known:
        for a in known:
            for b in known:
                if part[a] != part[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    part[a] = part[b] = min(part[a], part[b])
    assert got == {(i, len(sets[i]), part[i], part[i] == i) for i in sets}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_repeated_lines_stay_in_the_largest_document(spark, empty):
    line = "This line is shared by many documents, word for word."
    rows = ODD + [(k, f"own {k}\n  {line.upper() if k % 2 else line}\t\nend") for k in range(20, 27)]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(frame(spark, rows)).collect()}
    assert [got[k].n_dropped for k in range(20, 27)] == [1] * 6 + [0] and got[20].text == "own 20\nend"
    assert (got[7].text, got[7].n_lines, got[11].text) == ("", 1, ODD[6][1])
    few = line_dedup.drop_repeated_lines(frame(spark, rows[:12]))
    assert few.where("n_dropped > 0").count() == 0 and line_dedup.drop_repeated_lines(empty).count() == 0


def test_quality_rejects_anomalies_and_keeps_good_documents(spark, empty):
    rows = [(k, prose(k, 80)) for k in range(200)] + [(k, prose(k, 80).replace(" ", "### ")) for k in range(200, 220)]
    labels = spark.createDataFrame([(k, int(k < 200)) for k in range(0, 220, 2)] + [(None, 1), (3, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.assess(frame(spark, rows), labels).collect()}
    assert sum(got[k].kept for k in range(200)) >= 195 and not any(got[k].kept for k in range(200, 220))
    odd = quality.assess(frame(spark, ODD), labels).collect()
    assert len(odd) == len(ODD) and all(r.base_failed and not r.kept for r in odd)
    assert quality.assess(empty, labels).count() == 0
    assert quality.repeated_words(b"a b c x a b c y a a a a".split()) == 10


def test_toxic_words_are_learnt_from_examples(spark, empty):
    toxic = lambda k: f"{prose(k, 30)} {random.Random(k).choice(['insultone', 'insulttwo'])} {prose(k + 1, 30)}"
    rows = [(k, toxic(k) if k % 5 == 0 else prose(k, 60)) for k in range(1000)]
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(0, 1000)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score(frame(spark, rows), labels).collect()}
    held = [k for k in got if zlib.crc32(str(k).encode()) % 5 == 0]
    assert [k for k in held if got[k].held_out] == held
    assert np.mean([got[k].predicted == (k % 5 == 0) for k in held]) > 0.97
    assert toxicity.score(frame(spark, ODD), labels).where("predicted = 1").count() == 0
    assert toxicity.score(empty, labels).count() == 0


def test_rare_toxic_words_are_learnt():
    insults = [f"insult{a}{b}" for a in "abcdefghij" for b in "abcdefghij"]
    toxic = [toxicity.features(f"{prose(k, 30)} {insults[k % 100]}") for k in range(3000)]
    harmless = [toxicity.features(prose(k, 30)) for k in range(5000, 8000)]
    weights = toxicity.train(toxic, harmless[:2850] + toxic[:150], 0.05)
    marked = lambda texts: np.mean([weights[words].sum() + weights[-1] > 0 for words in texts])
    assert marked(toxic) > 0.95 and marked(harmless) < 0.01


def test_leaks_are_found_in_changed_wording(spark, empty):
    item = rare(5000, 40)
    changed = item.split()
    changed[7], changed[21] = "other", "words"
    rows = [(k, rare(k, 300)) for k in range(40)] + ODD
    rows += [(100, f"{rare(1, 90)} {item.upper()} {rare(2, 90)}"), (101, f"{rare(3, 33)} {' '.join(changed)} {rare(4, 10)}")]
    benchmark = spark.createDataFrame([(1, item), (2, rare(5001, 40)), (3, None), (4, "")], "item_id long, text string")
    got = decontamination.find_leaks(frame(spark, rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(100, 1), (101, 1)]
    assert decontamination.find_leaks(empty, benchmark).count() == 0
    assert decontamination.common_subsequence([b"a", b"b", b"c", b"d"], [b"b", b"x", b"d", b"a"]) == 2


def test_leaks_of_a_large_benchmark_are_found(spark):
    items = [(k, rare(6000 + k, 40)) for k in range(1500)]
    rows = [(k, f"{rare(k, 50)} {items[k * 37][1]} {rare(k + 100, 50)}") for k in range(40)]
    got = decontamination.find_leaks(frame(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(k, k * 37) for k in range(40)}


def test_leak_search_frees_what_it_sent_to_tasks(spark, monkeypatch):
    sent, context = [], type(spark.sparkContext)
    send = context.broadcast
    monkeypatch.setattr(context, "broadcast", lambda self, value: sent.append(send(self, value)) or sent[-1])
    benchmark = spark.createDataFrame([(1, rare(5000, 40))], "item_id long, text string")
    got = decontamination.find_leaks(frame(spark, [(k, f"{rare(k, 50)} {rare(5000, 40)}") for k in range(3)]), benchmark)
    assert len(sent) >= 4 and not any(value._jbroadcast.isValid() for value in sent)
    assert sorted(row.doc_id for row in got.collect()) == [0, 1, 2]


def test_sums_collected_from_tasks_come_in_small_blocks():
    width = decontamination.RANK + decontamination.EXTRA
    assert 8 * width * decontamination.TERMS_IN_BLOCK < 1 << 19


def test_an_item_that_many_documents_hold_is_found_in_all(spark):
    rows = [(k, f"{rare(k, 50)} {rare(5000, 36) if k % 3 == 0 else rare(k + 900, 36)} {rare(k + 500, 50)}") for k in range(150)]
    everyday = "it is what it was and that is all there is to it when all of us are in it"
    rows += [(k, f"{everyday if k == 200 else ''} {' '.join(random.Random(k).choices(everyday.split(), k=90))}") for k in range(200, 240)]
    benchmark = spark.createDataFrame([(1, rare(5000, 36)), (2, everyday)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(frame(spark, rows), benchmark).collect()}
    assert got == {(k, 1) for k in range(0, 150, 3)} | {(200, 2)}


def test_long_items_are_found_whole(spark):
    items = [(n, rare(7000 + n, n)) for n in (65, 170, 300, 1500)]
    rows = [(n, f"{rare(n, 77)} {text} {rare(n + 1, 50)}") for n, text in items] + [(1, " ".join(items[3][1].split()[:400]))]
    got = decontamination.find_leaks(frame(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.overlap) for r in got) == [(n, n, 1.0) for n, _ in items]


def test_licence_notices_are_found_in_any_place(spark, empty):
    notices = spark.createDataFrame(licenses.NOTICES, "license string, text string")
    rows = [(k, f"{prose(k, 40 + k)} {text} {prose(k, 9)}") for k, (_, text) in enumerate(licenses.NOTICES)] + ODD
    got = {(r.doc_id, r.license) for r in licenses.scan_licenses(frame(spark, rows), notices).collect()}
    assert got == {(k, name) for k, (name, _) in enumerate(licenses.NOTICES)}
    assert licenses.scan_licenses(empty, notices).count() == 0


def test_the_best_matching_licence_is_reported(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as"
           " published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    bsd = next(text for name, text in licenses.NOTICES if name == "BSD-2-Clause")
    cases = [("MIT", "Licensed under the MIT License"), ("AGPL-3.0", gnu.format("Affero ", 3)), ("GPL-2.0", gnu.format("", 2)),
             ("GPL-3.0", gnu.format("", 3)), ("BSD-2-Clause", bsd), ("ISC", "Released under the ISC license"),
             ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"), ("CC0-1.0", "released under CC0 1.0")]
    rows = [(k, f"{prose(k, 20)} {text} {prose(k, 9)}") for k, (_, text) in enumerate(cases)] + [(50, f"{cases[1][1]} {cases[3][1]}")]
    notices = spark.createDataFrame(licenses.NOTICES, "license string, text string")
    got = {(r.doc_id, r.license) for r in licenses.scan_licenses(frame(spark, rows), notices).collect()}
    assert got == {(k, name) for k, (name, _) in enumerate(cases)} | {(50, "AGPL-3.0"), (50, "GPL-3.0")}


def test_personal_data_spans(spark, empty):
    # made-up addresses and numbers
    text = "é a@b.c_d@e.f 1.2.3.4.5 300.1.1.1 no 4539 1488 0343 6467 +1 (22) 333-4444. password=0123abcd4567ef890123"
    got = {r.doc_id: r for r in personal_data.find_personal_data(frame(spark, [(1, text), *ODD])).collect()}
    read = lambda kind: [text[s.start:s.end] for s in got[1][kind]]
    assert read("email") == ["a@b.c", "_d@e.f"] and read("ip") == ["1.2.3.4"]
    assert read("card") == ["4539 1488 0343 6467"] and read("phone") == ["+1 (22) 333-4444"]
    assert read("credential") == ["0123abcd4567ef890123"]
    assert not any(got[7][kind] for kind in personal_data.PATTERNS) and personal_data.find_personal_data(empty).count() == 0


def plain_base_spans(text):
    """The four fixed kinds, with the plain forms of their patterns and a loop."""
    def luhn(number):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(number))) % 10 == 0

    count = lambda value: len(re.sub("[^0-9]", "", value))
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(part) <= 255 for part in v.split("."))),
             "card": (r"[0-9]([ -]?[0-9])+", lambda v: 16 <= count(v) <= 19 and luhn(re.sub("[^0-9]", "", v))),
             "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 8 <= count(v) <= 15)}
    return {kind: [m.span() for m in re.finditer(pattern, text) if valid(m[0])] for kind, (pattern, valid) in rules.items()}


def test_fixed_kinds_of_personal_data_equal_a_plain_search(spark):
    # made-up strings of the characters that the patterns turn on
    pieces = ["1", "22", "4539148803436467", "4539 1488 0343 6467", " ", "-", ".", "+", "@", "a", "é", "😀", "(", "1.2.3.4", "x@y.z", "\n", "  "]
    made = [(i, "".join(random.Random(i).choices(pieces, k=60))) for i in range(400)]
    made.append((400, "12 1.2.3.4 " * 50_000))  # a very long text full of numbers
    got = {r.doc_id: r for r in personal_data.find_personal_data(frame(spark, made)).collect()}
    for i, text in made:
        assert {kind: [tuple(s) for s in got[i][kind]] for kind in personal_data.BASE_KINDS} == plain_base_spans(text), text[:200]


def test_personal_data_without_a_fixed_form(spark):
    # made-up people, places and secrets
    said = {"credential": ["Winter2024", "QwErTyUiOpAs", "ab1.cd2!ef3"], "person": ["Maria Schmidt", "Peter J. Miller"],
            "address": ["12 Old Mill Road, London", "Gartenstraße 5, Berlin"], "national_number": ["123-45-6789"]}
    text = ("password = Winter2024, API_KEY: 'QwErTyUiOpAs' and the token is ab1.cd2!ef3. My name is Maria Schmidt, and Mr. Peter J. Miller "
            "lives at 12 Old Mill Road, London and also lives in Gartenstraße 5, Berlin. SSN: 123-45-6789.")
    clean = [(i, f"{prose(i, 30)} The key is here. Victoria Street was closed in 1999-12-3. {prose(i + 50, 9)}") for i in range(2, 30)]
    got = {r.doc_id: r for r in personal_data.find_personal_data(frame(spark, [(1, text), *clean])).collect()}
    assert {kind: [text[s.start:s.end] for s in got[1][kind]] for kind in said} == said
    assert not any(got[i][kind] for i, _ in clean for kind in said)


def test_conversations_are_read_back_exactly(spark):
    # made-up turns, some of which quote control strings
    turns = [(1, 0, "user", "<|end|> \\<|"), (1, 1, "assistant", "a<\\|b\\"), (1, 2, "assistant", None), (1, 3, "user", "|x"),
             (2, None, None, "no role"), (2, None, None, "no role")]
    rows = {r.conv_id: r for r in chat.formatted_digest(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    for conv in (1, 2):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        said = "".join(f"{role}\n{text}\n" for role, text in own)
        learnt = "".join(text for role, text in own if role == "assistant")
        assert rows[conv].turns_sha256 == hashlib.sha256(said.encode()).hexdigest() and rows[conv].n_turns == len(own)
        assert rows[conv].loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
