"""Token ids of byte-level BPE tokenizer files."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import cache

import numpy as np

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_names() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


def load_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids as the tokenizers library gives them, without added special tokens.

    A file whose ids follow the order of its merges is read as ranks for
    tiktoken, which returns the same ids several times faster. Its pattern gives up on runs
    of millions of blanks; texts that hold one go to the tokenizers library itself.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model.get("merges", [])]
    plain = (not spec.get("normalizer") and split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
             and split.get("use_regex", True) and not model.get("end_of_word_suffix")
             and all(model["vocab"].get(m) == 256 + n for n, m in enumerate(merged)))
    if plain:
        import tiktoken
        names = _byte_names()
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        ranks = {bytes(names[c] for c in word): i for word, i in model["vocab"].items() if word not in special}
        encoding = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

        def encode(text: str) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                return _library_encoder(path)(text)
        return encode
    return _library_encoder(path)


@cache
def _library_encoder(path: str) -> Callable[[str], np.ndarray]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
