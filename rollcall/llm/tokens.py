"""Byte-level BPE token ids of texts, with a memory of words already encoded."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex

TOKENIZER_FILE = "byte_bpe_50k.json"

#: Closes every document in a stream of ids.
END_ID = 0

#: Encoded words and pieces that one Python worker remembers (about 80 MB); the memory starts anew when full.
#: Workers outlive their tasks, so other work has to get by with what this leaves.
REMEMBERED_WORDS = 300_000

#: A space with no visible character behind it.
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
#: The pieces that byte-level BPE encodes on their own, in text of Latin letters, ASCII and line feeds.
PIECE = re.compile(
    r"'(?:[stmd]|re|ve|ll)| ?[A-Za-zÀ-ÖØ-öø-ɏ]+| ?[0-9]+| ?[!-/:-@\[-`{-~]+|[ \n]+(?![^ \n])|[ \n]+"
)
#: Any character that :data:`PIECE` does not know.
OTHER = re.compile(r"[^\n -~À-ÖØ-öø-ɏ]")


def _byte_symbols() -> dict[int, str]:
    """The visible character that stands for each byte in a byte-level vocabulary."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {byte: chr(256 + i) for i, byte in enumerate(others)}


BYTE_SYMBOLS = _byte_symbols()


def default_tokenizer() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class _Memory(dict):
    """Ids as bytes, worked out when first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, part: str) -> bytes:
        ids = self[part] = self.encode(part)
        return ids


class Encoder:
    """Gives the ids that the ``tokenizers`` library gives for whole texts, without special tokens.

    A byte-level tokenizer starts a new piece at every space that a visible character
    follows, so texts are cut there and the ids of each word are remembered.  New words
    often consist of known pieces, such as a known word and a comma, so the ids of pieces
    are remembered too.  Other tokenizers encode each text as a whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        split = parts.get("pre_tokenizer") or {}
        plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        self.by_word = parts.get("normalizer") is None and all(split.get(k) == v for k, v in plain.items())
        self.split, self.model = self.tokenizer.pre_tokenizer, self.tokenizer.model
        #: By words that follow a space, which is part of them.
        self.words = _Memory(self._word)
        #: By pieces that follow something else.
        self.pieces = _Memory(self._piece)

    def _symbols(self, symbols: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(symbols)]).tobytes()

    def _piece(self, piece: str) -> bytes:
        return self._symbols(piece.encode().decode("latin-1").translate(BYTE_SYMBOLS))

    def _split(self, text: str) -> list[str]:
        if OTHER.search(text):
            return [text[start:stop] for _, (start, stop) in self.split.pre_tokenize_str(text)]
        return PIECE.findall(text)

    def _word(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            return self._symbols(BYTE_SYMBOLS[0x20] + word)
        first, *others = self._split(" " + word)
        if others:
            return b"".join([self.words[first[1:]], *map(self.pieces.__getitem__, others)])
        return self._piece(first)

    def ids(self, text: str | None) -> np.ndarray:
        """Ids of a text; null counts as empty."""
        text = text or ""
        if not self.by_word:
            return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        if len(self.words) + len(self.pieces) > REMEMBERED_WORDS:
            self.words.clear()
            self.pieces.clear()
        first, *words = regex.split(r" (?=\S)", text) if LOOSE_SPACE.search(text) else text.split(" ")
        return np.frombuffer(b"".join([*map(self.pieces.__getitem__, self._split(first)), *map(self.words.__getitem__, words)]), np.uint32)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, kept for the life of a Python worker."""
    return Encoder(path)


def document_ids(path: str, text: str | None) -> np.ndarray:
    """Ids of a text and the end id."""
    return np.append(encoder(path).ids(text), np.uint32(END_ID))
