"""Token ids of whole texts, with each distinct piece of text encoded once.

The pre-tokenizers here always start a new token at a blank that follows a
non-blank, at a comma or stop after a letter, and at a letter after a stop and
a line end.  A text's ids are therefore those of the pieces between such cuts,
end to end.  Texts repeat their pieces, and looking ids up is much cheaper than
encoding them again.  Where a cut would not be safe, the text is encoded whole.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CUT = "\0"
# Texts whose blanks come in mixed runs, start the text, or that hold the cut mark.
_UNSAFE = r"(^|[\s\p{Z}\x0b\x1c-\x1f\x{85}\x{180e}]) |\x00"
# Byte-level vocabularies write each byte as one visible character: itself where it has one, else from U+0100 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(sorted(set(range(256)) - _VISIBLE))}
BLANK = chr(BYTE_LETTERS[32])


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file; special-token strings in a text are ordinary text.

    Ids of distinct pieces are kept.  When there are ``max_pieces``, those used since the last such time stay.
    """

    def __init__(self, path: str, max_pieces: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        first = spec["pre_tokenizer"] or {}
        self.keeps_blanks = first.get("type") == "ByteLevel" and bool(first.get("use_regex")) and not first.get("add_prefix_space") and not spec["normalizer"]
        part = first.get("pretokenizers", [{}])[0]
        self.drops_blanks = part.get("behavior") == "Removed" and bool(part.get("invert")) and r"[^\s\p{L}\p{N}]+" in part["pattern"].get("Regex", "")
        self.max_pieces, self.known, self.older = max_pieces, {}, {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word(self, piece: str) -> str | None:
        """The model's own spelling of a piece that is one word, or None if it isn't plainly one."""
        word = piece.removeprefix(" ")
        if not word.isalpha():
            return None
        if self.drops_blanks:
            piece = word.lower()
            if piece.isascii():
                return piece
            if not (piece.isalpha() and unicodedata.is_normalized("NFC", word) and "\u03a3" not in word):
                return None
        elif word.isascii():
            return word if word is piece else BLANK + word
        return piece.encode().decode("latin-1").translate(BYTE_LETTERS)

    def _pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece.  Single words go straight to the model, which saves half of the time."""
        if len(self.known) + len(pieces) > self.max_pieces:
            self.known, self.older = {}, self.known
        known, older, rest = self.known, self.older, []
        for piece in pieces:
            if piece not in known:
                if piece in older:
                    known[piece] = older[piece]
                elif word := self._word(piece):
                    known[piece] = array("I", [token.id for token in self.tokenizer.model.tokenize(word)]).tobytes()
                else:
                    rest.append(piece)
        for i in range(0, len(rest), 4096):
            known.update(zip(rest[i : i + 4096], self._whole(rest[i : i + 4096]), strict=True))
        return [known[piece] for piece in pieces]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts end to end, where each text starts with one more start at the end)."""
        whole = pa.array(np.full(len(texts), not (self.keeps_blanks or self.drops_blanks)))
        if self.keeps_blanks:
            whole = pc.match_substring_regex(texts, _UNSAFE)
        cut, mark = pc.if_else(whole, "", texts), CUT if self.keeps_blanks else " "
        if self.keeps_blanks:
            cut = pc.replace_substring_regex(cut, r"([.,]\n)(\p{L})", rf"\1{mark}\2")
            cut = pc.replace_substring(cut, " ", f"{mark} ")
        else:
            cut = pc.replace_substring(cut, "\n", mark)
        parts = pc.split_pattern(pc.replace_substring_regex(cut, r"(\p{L})([.,])", rf"\1{mark}\2"), mark)
        starts = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False), dtype=np.int64)])
        coded = parts.flatten().dictionary_encode()
        # By way of NumPy, Arrow makes Python texts several times faster.
        piece, ids = coded.indices, self._pieces(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        rest = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        if len(rest):
            piece = piece.to_numpy(zero_copy_only=False).copy()
            piece[starts[rest]] = len(ids) + np.arange(len(rest))
            ids = ids + self._whole(texts.take(pa.array(rest)).to_pylist())
        # Arrow copies the ids of all pieces end to end.
        _, ends, data = pa.array(ids, pa.large_binary()).take(pa.array(piece)).buffers()
        ends = np.frombuffer(ends, np.int64, len(piece) + 1)[starts] // 4
        return np.frombuffer(data or b"", np.uint32, ends[-1]), ends


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """The encoder of a file, kept between the tasks of a Python worker."""
    return TextEncoder(path)


def with_end(ids: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after each text, and the new starts."""
    return np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))
