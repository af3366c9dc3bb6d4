"""Encoding whole texts piece by piece, with each piece encoded once.

Byte-level tokenizers split a text before they merge, and never keep a space
that follows a visible character together with that character. A text can
therefore be cut before such spaces, and the pieces repeat often: most of a
corpus is answered from a dictionary. Texts with runs of white space are cut
into long stretches at safe spaces instead.

Words are remembered apart from the end marks that follow them, so a word that
is known needs no encoding before a new mark.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator

TOKENIZER_FILE = "byte_bpe_50k.json"
# Pieces remembered by one worker: about 60 MB.
REMEMBERED = 250_000
# Marks that stand at the end of words.
END_MARKS = ".,;:!?"
# Characters of text that are looked up together.
GROUP = 1_000_000
# Characters of a stretch that is encoded in one call.
STRETCH = 1 << 16
SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON; by default the byte-level one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def stretches(text: str) -> Iterator[str]:
    """The text cut at safe spaces into parts of about STRETCH characters."""
    start = 0
    while len(text) - start > STRETCH and (cut := SAFE_SPACE.search(text, start + STRETCH)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class PieceEncoder(dict):
    """Encodes texts to the bytes of their ids. ``encode`` does so for a list of strings.

    As a dictionary it holds, for what stands between two spaces, the ids of
    that piece with its leading space, or None where a cut would be unsafe.

    ``encode_words`` may encode strings faster that begin with their only space.
    ``words`` is the number of words to remember beside the pieces.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], list[bytes]],
        encode_words: Callable[[list[str]], list[bytes]] | None = None,
        words: int = REMEMBERED,
    ):
        super().__init__()
        self.encode = encode
        self.encode_words = encode_words or encode
        self.words: dict[str, bytes] = {}
        self.most_words = words

    def text_ids(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, in order, about a megabyte of text at a time."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= GROUP:
                yield from self._group_ids(group)
                group, size = [], 0
        yield from self._group_ids(group)

    def _group_ids(self, texts: list[str]) -> Iterator[bytes]:
        if len(self) >= REMEMBERED:
            self.clear()
        pieces = [text.split(" ") for text in texts]
        new = set().union(*[row[1:] for row in pieces]) - self.keys()
        unsafe = {piece for piece in new if not piece or piece[-1].isspace()}
        self.update(dict.fromkeys(unsafe))
        known = list(new - unsafe)
        self.update(zip(known, self._piece_ids(known), strict=True))
        firsts = self.encode([row[0] for row in pieces])
        for text, row, first in zip(texts, pieces, firsts, strict=True):
            found = list(map(self.__getitem__, row[1:]))
            if None in found or row[0][-1:].isspace():
                yield b"".join(self.encode(list(stretches(text))))
            else:
                yield first + b"".join(found)

    def _piece_ids(self, pieces: list[str]) -> list[bytes]:
        """The ids of new pieces, each with its leading space."""
        words, marks = [], []
        for piece in pieces:
            word = piece.rstrip(END_MARKS) if piece[-1] in END_MARKS else piece
            # The tokenizer parts letters from marks. Letters of other scripts
            # are left to it.
            if word is not piece and not (word and word[-1].isalpha() and word[-1] < "\u0250"):
                word = piece
            words.append(word)
            marks.append(piece[len(word) :])
        if len(self.words) >= self.most_words:
            self.words.clear()
        new = list(set(words) - self.words.keys())
        self.words.update(zip(new, self.encode_words([" " + word for word in new]), strict=True))
        kinds = list(set(marks))
        mark_ids = dict(zip(kinds, self.encode(kinds), strict=True))
        return [self.words[word] + mark_ids[mark] for word, mark in zip(words, marks, strict=True)]
