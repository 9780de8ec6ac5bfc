"""Token ids by a ``tokenizers`` file, with a faster engine where that gives the same ids."""

from __future__ import annotations

import json
from typing import Any

import numpy as np
import tiktoken
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")

# How a byte-level tokenizer splits text before it merges bytes.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The bytes that its vocabulary writes as themselves; the others become U+0100 and up, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_LONG_RUN_LENGTH = 4096


class TextEncoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level BPE is run by tiktoken, which is about ten times as fast. Other tokenizers,
    texts that hold an added token, and texts with very long runs, which tiktoken handles badly,
    go to ``tokenizers`` itself.
    """

    def __init__(self, tokenizer_json: str) -> None:
        settings = json.loads(tokenizer_json)
        self._json = tokenizer_json
        self._added = [token["content"] for token in settings["added_tokens"]]
        self._ranks = _byte_ranks(settings) if _is_plain_byte_level(settings) else None
        # The engines are built on first use, in the task.
        self._fast: tiktoken.Encoding | None = None
        self._general: Tokenizer | None = None

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        if (
            self._ranks
            and not _has_long_run(text)
            and not any(t in text for t in self._added)
        ):
            self._fast = self._fast or tiktoken.Encoding(
                "bytes",
                pat_str=_BYTE_LEVEL_SPLIT,
                mergeable_ranks=self._ranks,
                special_tokens={},
            )
            return self._fast.encode_to_numpy(text, disallowed_special=())
        if self._general is None:
            self._general = Tokenizer.from_str(self._json)
            self._general.no_truncation()
            self._general.no_padding()
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, ID_TYPE
        )


def _has_long_run(text: str) -> bool:
    """Whether some stretch of the text has no space, or nothing but white space."""
    parts = (
        text[end - _LONG_RUN_LENGTH : end]
        for end in range(_LONG_RUN_LENGTH, len(text), _LONG_RUN_LENGTH)
    )
    return any(" " not in part or part.isspace() for part in parts)


def _is_plain_byte_level(settings: dict[str, Any]) -> bool:
    """Whether this is a BPE on bytes, without further steps, whose ids follow its merges."""
    model = settings["model"]
    splitter = settings["pre_tokenizer"] or {}
    extras = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (model["type"], splitter.get("type")) != ("BPE", "ByteLevel") or any(
        map(model.get, extras)
    ):
        return False
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merged_ids = [model["vocab"]["".join(pair)] for pair in pairs]
    return (
        settings["normalizer"] is None
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and merged_ids == list(range(256, 256 + len(merged_ids)))
    )


def _byte_ranks(settings: dict[str, Any]) -> dict[bytes, int]:
    hidden = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    to_byte = dict(enumerate(hidden, start=0x100))
    model = settings["model"]
    return {
        token.translate(to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if rank < 256 + len(model["merges"])
    }
