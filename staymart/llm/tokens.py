"""Token ids of whole texts, as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from staymart.llm.common import remembered

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
PIECE_BPE = "piece_bpe_32k.model"

# Memory for the ids of words that a Python worker remembers, over all tasks and
# encoders it runs, and what one word takes besides its text and ids.
REMEMBERED_BYTES = 64_000_000
WORD_BYTES = 200

# White space outside ASCII, in UTF-8, each character as one number.
WIDE_SPACES = [int.from_bytes(c.encode(), "big") for c in map(chr, range(0x80, 0x10000)) if c.isspace()]
# A plain word has letters up to U+00FF and then any of these marks: cut between the two by every vocabulary.
MARKS = '.,;:!?)"#$%&*'
LETTERS = "".join(c for c in map(chr, range(0x100)) if c.isalpha())
PLAIN_WORD = re.compile(f"\n?[{LETTERS}]+[{re.escape(MARKS)}]*")
# A token over one of the borders around and inside plain words, in UTF-8.
OVER_BORDER = re.compile(
    rb"(?:[A-Za-z]|\xC2[\xAA\xB5\xBA]|\xC3[\x80-\xBF]|\A[\x80-\xBF])[ \n%b]|[%b][ \n]|\n(?:[A-Za-z\xC3]|\xC2(?:[\xAA\xB5\xBA]|\Z))"
    % (re.escape(MARKS).encode(), re.escape(MARKS).encode()))
# For each byte of plain words in UTF-8 whether it is white space (0), a letter's (1) or a mark (2).
KINDS = np.array([0 if byte in b" \n" else 2 if byte in MARKS.encode() else 1 for byte in range(256)])
# How far the sign of a character at the end of a word is from its usual one.
LAST = 0x200
# Plain words that the model merges as one string.
WORDS_AT_ONCE = 500
# A plain word and the space or line feed before it.
SPACED_PLAIN_WORD = re.compile(f"[ \n][{LETTERS}]+[{re.escape(MARKS)}]*")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in the given folder or, by default, in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder(path: str, plain: bool = False) -> WordEncoder:
    """The encoder for a vocabulary file, one per Python worker.

    The name of a special token in a text gives that token or, if ``plain``, the
    tokens of ordinary text.
    """
    encoders = remembered()
    if (path, plain) not in encoders:
        encoders[path, plain] = WordEncoder(path, plain)
    return encoders[path, plain]


def piece_encoder(path: str) -> PieceEncoder:
    encoders = remembered()
    if path not in encoders:
        encoders[path] = PieceEncoder(path)
    return encoders[path]


class KnownWords(dict):
    """Ids of words. When they take more than their share of memory, only those
    that are soon met again stay."""

    def __init__(self):
        self.held, self.older = 0, {}

    def missing(self, words: set[str]) -> set[str]:
        """The words whose ids are not known; room is made for them first."""
        if self.held > REMEMBERED_BYTES // max(1, len(remembered())):
            self.older = dict(self)
            self.clear()
            self.held = 0
        new = words.difference(self)
        again = [word for word in new if word in self.older]
        self.learn(again, [self.older[word] for word in again])
        new.difference_update(again)
        return new

    def learn(self, words: list[str], ids: list[bytes]) -> None:
        self.update(zip(words, ids))
        self.held += WORD_BYTES * len(words) + sum(map(len, words)) + sum(map(len, ids))


def content(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array of large strings or binaries, and where each value ends, after a 0."""
    _, offsets, data = values.buffers()
    ends = np.frombuffer(offsets, "i8")[values.offset:values.offset + len(values) + 1]
    return np.frombuffer(data or b"", "u1")[ends[0]:ends[-1]], ends - ends[0]


def word_starts(data: np.ndarray, ends: np.ndarray, line_feeds: bool = True) -> np.ndarray:
    """Where the words of some texts start, each with all white space before it.

    That is at the start of a text and at each space (or line feed) behind a
    character that is not white space.
    """
    starts = (data == 32) | (data == 10) if line_feeds else data == 32
    starts[1:] &= data[:-1] > 32
    wide = np.flatnonzero(starts[1:] & (data[:-1] >= 0x80)) + 1
    if len(wide):
        one, two, three = (data[wide - k].astype("i4") for k in (1, 2, 3))
        two = two << 8 | one
        starts[wide] = ~(np.isin(two, WIDE_SPACES) | np.isin(three << 16 | two, WIDE_SPACES))
    starts[ends[:-1][np.diff(ends) > 0]] = True
    return np.flatnonzero(starts)


def encode_by_word(texts: list[str], starts: Callable[[np.ndarray, np.ndarray], np.ndarray], known: KnownWords,
                   learn: Callable[[set[str]], None]) -> list[bytes]:
    """Ids of texts, put together from those of their words.

    ``starts`` says where words start; ``learn`` gets the ids of the words that are not known.
    """
    data, ends = content(pa.array(texts, pa.large_string()))
    if not len(data):
        return [b""] * len(texts)
    at = starts(data, ends)
    words = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(np.append(at, len(data))), pa.py_buffer(data)).dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    new = known.missing(set(distinct))
    if new:
        learn(new)
    ids = pa.array(list(map(known.__getitem__, distinct)), pa.large_binary()).take(words.indices)
    raw, after = content(ids)
    whole, cuts = memoryview(raw), after[np.searchsorted(at, ends)].tolist()
    return [bytes(whole[start:end]) for start, end in zip(cuts, cuts[1:])]


class WordEncoder:
    """Encodes texts word by word with a remembered vocabulary.

    No token of the tokenizers used here spans the border between a word and
    the white space after it. A text can be cut at these borders, its ids are
    those of its parts in order, and each distinct part needs encoding once.
    """

    def __init__(self, path: str, plain: bool = False):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.drops_space = self._ids("a  b") == self._ids("a b")
        self.known = KnownWords()
        self.merge, self.marks = self.tokenizer.model.tokenize, {}
        self.character = dict(enumerate(byte_characters()))
        self.signs = np.array([ord(c) for c in self.character.values()], "<u2")
        self.space, self.line_feed = self.character[ord(" ")], self.character[ord("\n")]
        probe = ["Stra\xDFe", "\xC9t\xE9.", 'Word",', "word.###", "word$%&*"] + ([] if self.drops_space else ["\nWord", "\nStra\xDFe!"])
        self.merges_alone = all(self._merged(key) == self._ids(self._written(key)) for key in probe)
        self.joint, self.starts_word = self._joint_model() if self.merges_alone else (None, None)

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _written(self, key: str) -> str:
        """The stretch of text that a plain word stands for: a space precedes it unless a line feed does."""
        return key if self.drops_space or key[0] == "\n" else " " + key

    def _merged(self, key: str) -> bytes | None:
        """Ids of a plain word, straight from the model's merges; None for any other word."""
        after_line = key[:1] == "\n"
        word = key[1:] if after_line else key
        letters = word.rstrip(MARKS)
        if not letters.isalpha() or not (letters.isascii() or max(letters) <= "\xFF"):
            return None
        marks = word[len(letters):]
        if self.drops_space:
            letters = letters.lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(self.character)
        if not (self.drops_space or after_line):
            letters = self.space + letters
        ids = array("I", [token.id for token in self.merge(letters)]).tobytes()
        if after_line:
            ids = self._part(self.line_feed) + ids
        return ids + self._part(marks) if marks else ids

    def _joint_model(self):
        """A model that merges many plain words as one string, and for each id whether
        its token starts a word there; None twice if tokens could cross the borders."""
        from tokenizers import Tokenizer
        from tokenizers.models import BPE

        model, end = self.tokenizer.model, self.tokenizer.model.end_of_word_suffix
        if model.ignore_merges or model.continuing_subword_prefix or model.unk_token or bool(end) != self.drops_space:
            return None, None
        if not end:
            tokens = self.token_bytes()
            if any(map(OVER_BORDER.search, tokens)):
                return None, None
            return Tokenizer(model), np.array([token[:1] in (b" ", b"\n") for token in tokens])

        # A character at the end of a word gets a sign of its own, so the end needs no end of the string.
        def signed(token: str) -> str:
            return token[:-len(end) - 1] + chr(ord(token[-len(end) - 1]) + LAST) if token.endswith(end) and token != end else token

        held = json.loads(self.tokenizer.to_str())["model"]
        vocabulary = {signed(token): i for token, i in held["vocab"].items()}
        if any(self.space in token[1:] or token[:1] == self.space and token[1:] for token in vocabulary):
            return None, None
        spaces = np.zeros(self.tokenizer.get_vocab_size(), bool)
        spaces[vocabulary[self.space]] = True
        return Tokenizer(BPE(vocabulary, [(signed(a), signed(b)) for a, b in held["merges"]])), spaces

    def _merged_together(self, keys: list[str]) -> list[bytes]:
        """Ids of plain words: no token crosses their borders, so many words merge as one string."""
        strings = []
        for at in range(0, len(keys), WORDS_AT_ONCE):
            text = (" " + " ".join(keys[at:at + WORDS_AT_ONCE])).replace(" \n", "\n")
            raw = np.frombuffer((text.lower() if self.drops_space else text).encode(), "u1")
            signs = self.signs[raw]
            if self.drops_space:
                kinds = KINDS[raw]
                signs += LAST * ((kinds != np.append(kinds[1:], 0)) & (kinds > 0)).astype("<u2")
            strings.append(signs.tobytes().decode("utf-16-le"))
        ids = np.concatenate([np.array(found.ids, "<u4") for found in self.joint.encode_batch_fast(strings, add_special_tokens=False)])
        starts = np.flatnonzero(self.starts_word[ids])
        ends = (4 * np.append(starts[1:], len(ids))).tolist()
        # the space before a word is no part of it where the vocabulary drops white space
        starts = (4 * (starts + self.drops_space)).tolist()
        raw = ids.tobytes()
        return [raw[start:end] for start, end in zip(starts, ends, strict=True)]

    def _part(self, marks: str) -> bytes:
        if marks not in self.marks:
            self.marks[marks] = array("I", [token.id for token in self.merge(marks)]).tobytes()
        return self.marks[marks]

    def encode(self, texts: list[str]) -> list[bytes]:
        return encode_by_word(texts, word_starts, self.known, self._learn)

    def _learn(self, new: set[str]) -> None:
        if self.merges_alone:
            plain = list(filter(SPACED_PLAIN_WORD.fullmatch, new))
            keys = [word[1:] if self.drops_space or word[0] == " " else word for word in plain]
            if plain:
                self.known.learn(plain, self._merged_together(keys) if self.joint else list(map(self._merged, keys)))
                new.difference_update(plain)
        rest = list(new)
        if rest:
            found = self.tokenizer.encode(rest, is_pretokenized=True, add_special_tokens=False)
            raw = np.array(found.ids, "<u4").tobytes()
            word = np.array(found.word_ids, "i8")
            ends = (4 * np.searchsorted(word, np.arange(len(rest) + 1))).tolist()
            self.known.learn(rest, [raw[start:end] for start, end in zip(ends, ends[1:])])

    def token_bytes(self) -> list[bytes]:
        """What each id stands for, for a byte-level vocabulary."""
        byte_of = {char: byte for byte, char in enumerate(byte_characters())}
        names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        return [bytes(byte_of[c] for c in name) if byte_of.keys() >= set(name) else name.encode() for name in names]


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: printable
    Latin-1 characters for themselves, the other bytes in order from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [byte for byte in range(256) if byte not in set(printable)]
    return [chr(byte) if byte in set(printable) else chr(0x100 + other.index(byte)) for byte in range(256)]


class PieceEncoder:
    """Encodes texts that start with a space, word by word.

    The model adds this space itself, so it gets words without theirs. Its
    pieces hold spaces at their start only; if not, whole texts are encoded.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.by_word = not any("\u2581" in piece.lstrip("\u2581") for piece in self.pieces)
        self.known = KnownWords()

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(ids, "<u4").tobytes() for ids in self.model.encode([text[1:] for text in texts], num_threads=1)]

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self._ids(texts)
        return encode_by_word(texts, self._word_starts, self.known, self._learn)

    def _word_starts(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Spaces at the end of a text belong to its last word."""
        at = word_starts(data, ends, line_feeds=False)
        after = np.append(at[1:], len(data))
        alone = np.flatnonzero((data[after - 1] == 32) & ~np.isin(at, ends))
        return np.delete(at, [k for k in alone if not data[at[k]:after[k]].tobytes().strip(b" ")])

    def _learn(self, new: set[str]) -> None:
        words = list(new)
        self.known.learn(words, self._ids(words))

    def token_bytes(self) -> list[bytes]:
        """What each id stands for."""
        return [bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("\u2581", " ").encode()
                for i, piece in enumerate(self.pieces)]
