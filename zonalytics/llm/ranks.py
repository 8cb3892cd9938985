"""Byte-level BPE from a file of token ranks."""

from __future__ import annotations

import base64

import tiktoken

from zonalytics.llm.rows import kept_in_worker

#: How the vocabulary's texts were split into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> tiktoken.Encoding:
    """The encoding of a file with a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def rank_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a file of ranks; a worker reads it once."""
    return kept_in_worker(f"ranks {path}", lambda: read_ranks(path))
