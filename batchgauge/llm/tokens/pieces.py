"""SentencePiece encoding and decoding for BPE models with byte fallback.

The sentencepiece library supplies the vocabulary and verifies the output; merging and decoding are implemented here. A
null text is treated as empty and encodes to just the EOS id. Each text is encoded independently, without truncation.
"""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from batchgauge.llm.tokens.merging import MergeRules, append_id, encode_by_word
from batchgauge.llm.udfs import map_text_batches, to_byte_buffers

# SentencePiece represents spaces with this marker, so a literal marker in the input also decodes to a space.
SPACE_MARKER = "▁"

_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class SentencePieceModel:
    """The vocabulary of a SentencePiece model file, loaded on the driver and serialized to the executors."""

    def __init__(self, path: str | Path) -> None:
        self._library = processor = SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        probe = " Aﬁ  \t"
        if processor.unk_id() in self._byte_ids or processor.normalize(
            probe
        ) != f" {probe}".replace(" ", SPACE_MARKER):
            raise ValueError(
                "Only models with byte fallback, a leading space and no normalisation are supported"
            )

        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = [
            token_id
            for token_id in range(len(processor))
            if not any(check(token_id) for check in special_checks)
        ]
        vocab = {
            processor.id_to_piece(token_id).replace(SPACE_MARKER, " "): token_id
            for token_id in normal_ids
        }
        self._rules = MergeRules(
            (
                vocab[piece[:split]],
                vocab[piece[split:]],
                token_id,
                processor.get_score(token_id),
            )
            for piece, token_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        )
        char_ids = {
            ord(piece): token_id for piece, token_id in vocab.items() if len(piece) == 1
        }
        self._character_ids = np.full(max(char_ids) + 2, -1, np.int32)
        self._character_ids[list(char_ids)] = list(char_ids.values())

        surfaces = [b""] * len(processor)
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        for byte, token_id in enumerate(self._byte_ids):
            surfaces[token_id] = bytes([byte])
        # Text can be split between two bytes that are never adjacent in a piece, except inside a multi-byte character.
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        for piece, token_id in vocab.items():
            surfaces[token_id] = surface = piece.encode()
            self._separable[list(surface[:-1]), list(surface[1:])] = False
        self._surfaces = pa.array(surfaces)

    def encode(self, texts: pa.Array, verify: bool = True) -> pa.ListArray:
        """Return each text's token ids followed by the EOS id. With `verify`, raise on any mismatch with the library."""
        normalized = pc.replace_substring(texts, SPACE_MARKER, " ")
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.utf8_replace_slice(normalized, 0, 0, " ")
        )
        ids = append_id(
            encode_by_word(prefixed, self._cuts, self._encode_words),
            self._library.eos_id(),
        )
        if verify:
            for text, actual_ids in zip(texts, ids):
                if actual_ids.values.to_numpy().tolist() != self._library.encode(
                    text.as_py(), add_eos=True
                ):
                    raise RuntimeError(
                        f"The sentencepiece library encodes {text.as_py()[:80]!r} differently"
                    )
        return ids

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Control ids are dropped, and each invalid UTF-8 byte becomes U+FFFD."""
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        flat_ids = ids.flatten()
        data, byte_offsets = to_byte_buffers(self._surfaces.take(flat_ids))
        texts = []
        for start, end in zip(
            byte_offsets[offsets[:-1]].tolist(), byte_offsets[offsets[1:]].tolist()
        ):
            if start < end and data[start] == ord(" "):
                first_id = flat_ids[
                    np.searchsorted(byte_offsets, start, side="right") - 1
                ].as_py()
                start += self._library.id_to_piece(first_id).startswith(SPACE_MARKER)
            texts.append(_decode_utf8(data[start:end].tobytes()))
        return pa.array(texts, pa.string())

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        return self._separable.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, starting from one symbol per character, or one per byte for out-of-vocabulary characters."""
        data, offsets = to_byte_buffers(words)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        is_char_start = data & 0xC0 != 0x80
        symbols = self._character_ids.take(code_points, mode="clip")[
            np.cumsum(is_char_start) - 1
        ]
        symbol_positions = np.flatnonzero(is_char_start | (symbols < 0))
        symbols = np.where(symbols < 0, self._byte_ids[data], symbols)
        return self._rules.apply(
            symbols[symbol_positions], np.searchsorted(symbol_positions, offsets)
        )


def encode(
    text: Column | str, model: SentencePieceModel, verify: bool = True
) -> Column:
    """Encode text to token ids ending in EOS. `verify` checks every text against the library, at several times the cost."""
    return map_text_batches(
        lambda texts: model.encode(texts, verify), "array<int>", text
    )


def decode(ids: Column | str, model: SentencePieceModel) -> Column:
    """Decode token ids to text. Null ids are skipped, and a null array decodes to an empty string."""

    @F.arrow_udf("string")
    def decoded(batch: pa.Array) -> pa.Array:
        return model.decode(batch)

    return decoded(F.coalesce(F.array_compact(ids), F.array()))


def encode_and_decode(
    text: Column | str, model: SentencePieceModel, verify: bool = True
) -> Column:
    """Round-trip text in a single UDF, returning a struct of its token `ids` and the `decoded` text."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts, verify)
        return pa.StructArray.from_arrays([ids, model.decode(ids)], ["ids", "decoded"])

    return map_text_batches(round_trip, "struct<ids array<int>, decoded string>", text)


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
