"""A SentencePiece vocabulary of the merge (BPE) type, as arrays that tasks can work with."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import to_binary_array, to_byte_buffer, lengths_to_offsets

SPACE_MARK = "▁"
NO_MERGE = -1


class PieceModel(NamedTuple):
    """The tables of one vocabulary. Its size is the id ``blank``, which merges with nothing."""

    surfaces: pa.Array
    widths: np.ndarray
    ranks: np.ndarray
    character_pieces: np.ndarray
    byte_pieces: np.ndarray
    pair_keys: pd.Index
    pair_pieces: np.ndarray

    @classmethod
    def of(
        cls, pieces: dict[str, int], scores: list[float], byte_pieces: list[int]
    ) -> PieceModel:
        """From the ids of the text pieces, every id's score, and the id of each byte value."""
        blank = len(scores)
        surfaces = [b""] * blank
        widths = np.ones(blank + 1, np.int64)
        characters, pairs = {}, {}
        for value, piece_id in enumerate(byte_pieces):
            surfaces[piece_id] = bytes([value])
        for piece, piece_id in pieces.items():
            text = piece.replace(SPACE_MARK, " ")
            surfaces[piece_id], widths[piece_id] = text.encode(), len(text)
            if len(text) == 1:
                characters[ord(text)] = piece_id
            for cut in range(1, len(piece)):
                if piece[:cut] in pieces and piece[cut:] in pieces:
                    pairs[pieces[piece[:cut]] * (blank + 1) + pieces[piece[cut:]]] = (
                        piece_id
                    )
        character_pieces = np.full(max(characters) + 2, blank, np.int32)
        character_pieces[list(characters)] = list(characters.values())
        _, ranks = np.unique(-np.array(scores), return_inverse=True)
        return cls(
            pa.array(surfaces, pa.binary()),
            widths,
            ranks,
            character_pieces,
            np.array(byte_pieces, np.int32),
            pd.Index(list(pairs), np.int64),
            np.array([*pairs.values(), NO_MERGE]),
        )

    @property
    def blank(self) -> int:
        return len(self.surfaces)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each two neighbours spell together, or ``NO_MERGE``."""
        keys = np.asarray(left, np.int64) * (self.blank + 1) + right
        return self.pair_pieces[self.pair_keys.get_indexer(keys)]

    def merged_pair(self, left: int, right: int) -> int:
        """``merged`` for a single pair."""
        key = left * (self.blank + 1) + right
        return self.pair_pieces.item(
            self.pair_keys.get_loc(key) if key in self.pair_keys else -1
        )

    def spell(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The words as one piece for each character, or else for each of its bytes, and offsets."""
        data, offsets = to_byte_buffer(words)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        opens_character = data & 0xC0 != 0x80
        pieces = self.character_pieces.take(code_points, mode="clip")[
            opens_character.cumsum() - 1
        ]
        unknown = pieces == self.blank
        kept = opens_character | unknown
        return (
            np.where(unknown, self.byte_pieces[data], pieces)[kept],
            lengths_to_offsets(kept)[offsets],
        )

    def decode(self, piece_lists: pa.Array) -> pa.Array:
        """The bytes that each list of ids spells, less the space that encoding puts first."""
        data, offsets = to_byte_buffer(self.surfaces.take(piece_lists.flatten()))
        lengths = piece_lists.value_lengths().fill_null(0).to_numpy()
        spelled = to_binary_array(data, offsets[lengths_to_offsets(lengths)])
        trimmed = pc.binary_replace_slice(spelled, 0, 1, b"")
        return pc.if_else(pc.starts_with(spelled, " "), trimmed, spelled)
