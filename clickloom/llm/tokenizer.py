"""Encode text to SentencePiece token ids and decode ids back to text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from clickloom.llm.arrays import lengths_to_offsets, concat_ranges, reduce_runs
from clickloom.llm.batches import chunk_slices, apply_text_udf, sanitize_texts
from clickloom.llm.frames import with_struct_fields
from clickloom.llm.piece_lattice import (
    NO_PIECE,
    UnigramSegmenter,
    Lattice,
    BpeSegmenter,
)

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"
# Chunks are large because each distinct word is encoded once per chunk; words are indexed in smaller batches.
_CHUNK_BYTES = 6 * 2**20
_INDEX_CHARACTERS = 2**18
_DECODED_IDS = 2**19


def load_tokenizer(model_bytes: bytes) -> PieceTokenizer:
    """Build a tokenizer from the contents of a unigram or BPE `.model` file.

    Rejects models with user-defined or unused pieces, or with a piece containing a character that is not itself a piece.
    """
    proto = ModelProto.FromString(model_bytes)
    piece_types = ModelProto.SentencePiece
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    surfaces, normal_pieces, byte_ids = [], [], {}
    for piece_id, entry in enumerate(proto.pieces):
        surface = (
            trainer.unk_surface.encode() if entry.type == piece_types.UNKNOWN else b""
        )
        if entry.type == piece_types.NORMAL:
            normal_pieces.append(
                (entry.piece.replace(SPACE_MARK, " "), entry.score, piece_id)
            )
            surface = normal_pieces[-1][0].encode()
        elif entry.type == piece_types.BYTE:
            surface = bytes.fromhex(entry.piece[3:5])
            byte_ids[surface[0]] = piece_id
        elif entry.type not in (piece_types.UNKNOWN, piece_types.CONTROL):
            raise ValueError(
                f"user-defined and unused pieces are not supported: {entry.piece}"
            )
        surfaces.append(surface)
    pieces, scores, ids = zip(*sorted(normal_pieces, key=lambda entry: len(entry[0])))
    if trainer.model_type not in (trainer.UNIGRAM, trainer.BPE) or not set(
        "".join(pieces)
    ) <= set(pieces):
        raise ValueError(
            "only unigram and BPE models whose characters are all pieces are supported"
        )
    if trainer.treat_whitespace_as_suffix or any(
        " " in piece.lstrip(" ") for piece in pieces
    ):
        raise ValueError(
            "only models whose pieces have spaces at their start alone are supported"
        )
    needs_normalizer = (
        normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
    )
    return PieceTokenizer(
        pieces=np.array(pieces),
        ids=np.array([*ids, trainer.unk_id], np.int32),
        byte_ids=np.array([byte_ids[byte] for byte in sorted(byte_ids)], np.int32),
        surfaces=pa.array(surfaces, pa.binary()),
        rule=(
            BpeSegmenter(pieces, scores)
            if trainer.model_type == trainer.BPE
            else UnigramSegmenter(scores)
        ),
        leading_space=normalizer.add_dummy_prefix,
        normalizer=(
            SentencePieceProcessor(model_proto=model_bytes)
            if needs_normalizer
            else None
        ),
    )


@dataclass(frozen=True)
class PieceTokenizer:
    """A SentencePiece tokenizer whose fixed-size vocabulary is serialized with each task. No method causes a shuffle.

    Rows are processed independently and without truncation, so duplicate rows get identical results and empty input
    gives empty output. Null text is treated as empty and has no ids. Output columns overwrite those of the same name.
    """

    pieces: np.ndarray
    ids: np.ndarray
    byte_ids: np.ndarray
    surfaces: pa.Array
    rule: BpeSegmenter | UnigramSegmenter
    leading_space: bool
    normalizer: SentencePieceProcessor | None

    def encode(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add each text's token `ids`, without BOS or EOS tokens. Special token names are encoded as plain text."""
        encoded = apply_text_udf(
            text_col,
            lambda texts: {"ids": self.encode_texts(texts)},
            "ids array<int>",
            _CHUNK_BYTES,
        )
        return with_struct_fields(docs, encoded)

    def decode(self, df: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Decode each list of ids into a `decoded` column.

        Null lists, null ids and control tokens produce no text, out-of-vocabulary ids decode as the unknown
        token, and invalid UTF-8 bytes become U+FFFD.
        """

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self.decode_ids, batches)

        return df.withColumn("decoded", arrow_udf(decode_batches, "string")(ids_col))

    def round_trip(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Encode and decode in a single UDF, to avoid sending the ids to the JVM and back in between."""

        def encode_and_decode(texts: pa.Array) -> dict:
            ids = self.encode_texts(texts)
            return {"ids": ids, "decoded": self.decode_ids(ids)}

        return with_struct_fields(
            docs,
            apply_text_udf(
                text_col,
                encode_and_decode,
                "ids array<int>, decoded string",
                _CHUNK_BYTES,
            ),
        )

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode a chunk of texts. Words are segmented independently, since no piece spans the spaces after a word."""
        normalized = self._normalize(texts)
        data = np.frombuffer(
            b"".join(normalized.cast(pa.binary()).to_pylist()), np.uint8
        )
        text_starts = lengths_to_offsets(pc.binary_length(normalized).to_numpy())
        is_space = data == ord(" ")
        is_word_start = np.append(is_space & ~np.roll(is_space, 1), True)
        is_word_start[text_starts] = True
        starts = np.flatnonzero(is_word_start).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        batches = chunk_slices(pc.utf8_length(words.dictionary), _INDEX_CHARACTERS) or [
            slice(0)
        ]
        distinct_word_ids = pa.concat_arrays(
            [self._encode_words(words.dictionary[batch]) for batch in batches]
        )
        word_ids = distinct_word_ids.take(words.indices)
        return pa.ListArray.from_arrays(
            word_ids.offsets.take(np.searchsorted(starts, text_starts)), word_ids.values
        )

    def decode_ids(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to a string."""
        texts = []
        for chunk in chunk_slices(id_lists.value_lengths(), _DECODED_IDS):
            raw_ids = id_lists[chunk].flatten()
            counts = id_lists[chunk].value_lengths().fill_null(0).to_numpy()
            in_vocabulary = pc.and_(
                pc.greater_equal(raw_ids, 0), pc.less(raw_ids, len(self.surfaces))
            )
            ids = pc.if_else(in_vocabulary, raw_ids, self.ids[NO_PIECE])
            surfaces = self.surfaces.take(ids).fill_null(b"")
            joined = pc.binary_join(
                pa.ListArray.from_arrays(lengths_to_offsets(counts), surfaces),
                pa.scalar(b""),
            )
            # Strip the dummy prefix space added during encoding, but only if it comes from a normal piece.
            has_text = pc.binary_length(surfaces).to_numpy() > 0
            first_ids = np.append(ids.filter(has_text), -1)[
                lengths_to_offsets(reduce_runs(np.add, has_text, counts))[:-1]
            ]
            has_prefix = pc.and_(
                pc.starts_with(joined, " "),
                np.isin(first_ids, self.ids[:NO_PIECE]) & self.leading_space,
            )
            texts.append(
                sanitize_texts(
                    pc.if_else(
                        has_prefix, pc.binary_replace_slice(joined, 0, 1, ""), joined
                    )
                )
            )
        return pa.concat_arrays(texts or [pa.array([], pa.string())])

    def _normalize(self, texts: pa.Array) -> pa.Array:
        if self.normalizer is not None:
            texts = pa.array(
                [self.normalizer.normalize(text) for text in texts.to_pylist()],
                pa.string(),
            )
        elif self.leading_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        return pc.replace_substring(texts, SPACE_MARK, " ")

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the ids of each word, using a single lattice over the concatenated, NUL-terminated words."""
        joined = "\0".join(words.to_pylist()) + "\0"
        word_ends = np.cumsum(pc.utf8_length(words).to_numpy() + 1)
        lattice = Lattice(np.frombuffer(joined.encode("utf-32-le"), "<u4"), self.pieces)
        last_pieces = self.rule.relax(lattice)
        ends = np.setdiff1d(
            lattice.path(last_pieces)[:-1], word_ends, assume_unique=True
        )
        ids = self.ids[last_pieces[ends]]
        is_unknown = last_pieces[ends] == NO_PIECE
        if len(self.byte_ids):
            data = np.frombuffer(joined.encode(), np.uint8)
            byte_starts = np.flatnonzero(data & 0xC0 != 0x80)
            repeats = np.where(is_unknown, byte_starts[ends] - byte_starts[ends - 1], 1)
            fallback_ids = self.byte_ids[
                data[
                    concat_ranges(
                        byte_starts[ends[is_unknown] - 1], repeats[is_unknown]
                    )
                ]
            ]
            ids = np.repeat(ids, repeats)
            ids[np.repeat(is_unknown, repeats)] = fallback_ids
        else:
            # Without byte fallback, consecutive unknown characters collapse into one unknown token.
            repeats = ~(
                is_unknown & np.roll(is_unknown, 1) & (np.diff(ends, prepend=-1) == 1)
            )
            ids = ids[repeats]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(repeats)[np.searchsorted(ends, np.append(0, word_ends))],
            ids,
        )
