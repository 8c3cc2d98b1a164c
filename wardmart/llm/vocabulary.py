"""The pieces of a SentencePiece model, as arrays that tasks can search and spell with."""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece

DEFAULT_MODEL = "piece_bpe_32k.model"
# So low that a byte is never drawn where pieces can spell the text.
_BYTE_LOG_PROBABILITY = -1e4


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id, spelled in UTF-8 with a real space where the model writes "▁"."""

    spellings: pa.Array
    log_probabilities: np.ndarray
    byte_ids: np.ndarray
    # What the model puts in front of every text: a space or nothing.
    prefix: bytes
    # A trie: entry ``n`` of ``steps`` is ``256 * node + byte`` and leads to node ``n + 1``.
    steps: np.ndarray
    step_ids: np.ndarray
    # Whether any piece holds the byte pair ``256 * first + second``.
    joinable: np.ndarray

    @classmethod
    def load(cls, model_path: str | None = None) -> Vocabulary:
        """Read a model that has byte fallback; by default the one in the folder ``TOKENIZER_DIR``.

        A unigram model's scores are log probabilities. A BPE model only ranks its pieces, and gets
        the probabilities that Zipf's law gives to those ranks.
        """
        path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = list(range(model.get_piece_size()))
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(model.is_byte(byte_ids.tolist())):
            raise ValueError(
                f"{path} has no byte fallback, so it cannot spell every text"
            )
        special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
        is_text = ~np.any([kind(ids) for kind in special], axis=0)
        spellings = [
            model.id_to_piece(one).replace("▁", " ").encode() if is_text[one] else b""
            for one in ids
        ]
        trie = _build_trie(spellings)

        scores = np.array(model.get_score(ids))
        if np.all(scores == np.round(scores)):
            frequencies = 1 / np.maximum(np.cumsum(is_text), 1)
            scores = np.log(frequencies / frequencies[is_text].sum())
        scores[byte_ids] = _BYTE_LOG_PROBABILITY
        for byte, piece_id in enumerate(byte_ids):
            spellings[piece_id] = bytes([byte])
        prefix = b" " if model.encode("a", out_type=str)[0].startswith("▁") else b""
        return cls(pa.array(spellings, pa.binary()), scores, byte_ids, prefix, *trie)


def _build_trie(spellings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    nodes: dict[int, int] = {}
    ends, joinable = {}, np.zeros(256 * 256, bool)
    for piece_id, spelling in enumerate(spellings):
        node = 0
        for byte in spelling:
            node = nodes.setdefault(256 * node + byte, len(nodes) + 1)
        ends[node] = piece_id
        joinable[
            [256 * first + second for first, second in zip(spelling, spelling[1:])]
        ] = True
    return (
        np.array(list(nodes)),
        np.array([ends.get(node, -1) for node in nodes.values()], np.int32),
        joinable,
    )
