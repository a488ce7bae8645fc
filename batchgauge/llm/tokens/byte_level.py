"""Batched byte-level BPE encoding that produces the same token ids as the tokenizers library."""

from __future__ import annotations

import json
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from batchgauge.llm.tokens.merging import MergeRules, encode_by_word
from batchgauge.llm.udfs import to_byte_buffers

# An optional space followed by Latin, Greek or Cyrillic letters. The library's pre-tokenizer never splits these words.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏα-ωА-я]{1,31}$"


class ByteLevelTokenizer:
    """A tokenizer that splits texts at guaranteed pre-tokenizer boundaries and encodes each distinct word once per batch.

    Plain words use vectorized merging with the file's BPE rules. All other words fall back to the tokenizers library.
    """

    def __init__(self, path: str | Path) -> None:
        config_json = Path(path).read_text(encoding="utf-8")
        self._library = Tokenizer.from_str(config_json)
        config = json.loads(config_json)
        self._library.no_truncation()
        self._library.no_padding()

        # Whitespace after a visible ASCII character starts a new token, as does punctuation after a letter.
        self._separable = np.zeros((256, 256), bool)
        self._separable[0x21:0x7F, list(b" \t\r\n")] = True
        self._separable[
            np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))
        ] = True
        self._check_supported(config)

        vocab = config["model"]["vocab"]
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._rules = MergeRules(
            (vocab[a], vocab[b], vocab[a + b], -rank)
            for rank, (a, b) in enumerate(merges)
        )
        # The vocabulary maps visible bytes to themselves, and all others to characters starting at U+0100.
        remapped_bytes = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        byte_chars = (
            chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
            for byte in range(256)
        )
        self._byte_ids = np.array([vocab[char] for char in byte_chars], np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        return encode_by_word(texts, self._cuts, self._encode_words)

    def _check_supported(self, config: dict) -> None:
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        is_plain_bpe = (
            model["type"] == "BPE"
            and not config["normalizer"]
            and not any(map(model.get, unsupported_options))
        )
        uses_byte_level_regex = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        added_tokens_intact = not any(
            token["rstrip"]
            or token["lstrip"]
            or self._cuts(np.frombuffer(token["content"].encode(), np.uint8)).any()
            for token in config["added_tokens"]
        )
        if (
            not (is_plain_bpe and uses_byte_level_regex and added_tokens_intact)
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError("Only plain byte-level BPE vocabularies are supported")

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        is_boundary = self._separable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        # A space followed by a visible ASCII or two-byte character starts a new word, regardless of what precedes it.
        next_byte = data[2:]
        is_boundary[:-1] |= (data[1:-1] == ord(" ")) & (
            (next_byte > 0x20) & (next_byte < 0x7F)
            | (next_byte > 0xC2) & (next_byte < 0xE0)
        )
        return is_boundary

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        data, offsets = to_byte_buffers(words.filter(is_plain))
        fallback_ids = [
            self._library.encode(word, add_special_tokens=False).ids
            for word in words.filter(~is_plain).to_pylist()
        ]
        plain_ids = self._rules.apply(self._byte_ids[data], offsets)
        ids = pa.concat_arrays(
            [plain_ids, pa.array(fallback_ids, pa.list_(pa.int32()))]
        )
        return ids.take(
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
