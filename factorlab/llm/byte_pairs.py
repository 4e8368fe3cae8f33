"""Byte-level BPE vocabularies: token ids, the bytes behind them, and control tokens for templates."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How texts are split before merging: contractions, words, numbers, signs and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile(r"\s{5000}")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else the next one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairs:
    """A vocabulary from the text of its tokenizer .json file, with further control tokens if given.

    Without control tokens, the strings of the file's own special tokens are ordinary text.
    """

    def __init__(self, spec: str, controls: tuple[str, ...] = ()):
        model = json.loads(spec)["model"]
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if set(token) <= letters.keys()}
        special = {t["content"]: t["id"] for t in json.loads(spec)["added_tokens"]}
        ranks = {token: i for token, i in ranks.items() if i not in special.values()}
        first = max([*ranks.values(), *special.values()]) + 1
        self.controls = {c: first + i for i, c in enumerate(controls)}
        self.fast = tiktoken.Encoding("byte-pairs", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.controls)
        self.safe = Tokenizer.from_str(spec)
        self.safe.add_special_tokens(list(controls))
        self.safe.encode_special_tokens = not controls
        self.bytes = [b""] * (first + len(controls))
        for token, i in [*ranks.items(), *((c.encode(), i) for c, i in self.controls.items())]:
            self.bytes[i] = token
        self.sizes = np.array([len(b) for b in self.bytes], np.int64)

    def encode(self, text: str) -> list[int]:
        """Token ids. The fast encoder can't match very long white space, so such texts take the other one."""
        if len(text) >= 5000 and LONG_SPACE.search(text):
            return self.safe.encode(text, add_special_tokens=False).ids
        return self.fast.encode(text, allowed_special="all") if self.controls else self.fast.encode_ordinary(text)


@lru_cache(maxsize=4)
def load(spec: str, controls: tuple[str, ...] = ()) -> BytePairs:
    """The vocabulary, built once in each Python process."""
    return BytePairs(spec, controls)
