"""Byte-level BPE of whole texts, with each distinct word encoded once.

The tokenizer's pattern always ends a piece where white space follows other
characters.  Texts are cut there, so a cut piece has the same ids alone as in
its text, and its ids can be kept for the next time it occurs.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np

from zonalytics.llm.rows import Known, kept_in_worker

#: All characters that Unicode counts as white space.
WHITE = "\t-\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
PIECE = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
WHITE_AFTER = re.compile(f"[^{WHITE}][{WHITE}]")


class PieceEncoder:
    """Ids of texts as little-endian unsigned 32-bit numbers.

    With ``special``, special tokens' strings in a text become those tokens.
    """

    def __init__(self, path: str, special: bool = True):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special
        self.known = Known()
        #: Each id's length in UTF-8: the vocabulary writes every byte as one character, special tokens as themselves.
        special = self.tokenizer.get_added_tokens_decoder()
        self.lengths = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.lengths[i] = len(token.encode() if i in special else token)

    def encode(self, texts: list[str]) -> list[bytes]:
        pieces = [PIECE.findall(t) for t in texts]
        self._learn(self.known.missing(pieces))
        ids = self.known.values.__getitem__
        return [b"".join(map(ids, p)) for p in pieces]

    def _learn(self, new: list[str]) -> None:
        """Encode new pieces, many in one text where each is a word after white space, and tell them apart by length.

        Pieces of white space alone could share a token with the next piece.
        """
        joined = [p for p in new if p[0] == " " and not p.isspace()]
        alone = [p for p in new if p[0] != " " or p.isspace()]
        texts = ["".join(joined[i : i + 200]) for i in range(0, len(joined), 200)] + alone
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), "<u4")
        ends = np.cumsum(self.lengths[ids])
        pieces = joined + alone
        stops = np.searchsorted(ends, np.cumsum([len(p.encode()) for p in pieces])) + 1
        data, at = ids.tobytes(), 0
        for piece, stop in zip(pieces, (4 * stops).tolist()):
            self.known.values[piece] = data[at:stop]
            at = stop


def encoder(path: str) -> PieceEncoder:
    """The encoder of a tokenizer file; a worker keeps it between tasks."""
    return kept_in_worker(f"pieces {path}", lambda: PieceEncoder(path))
