"""Subword tokenization with a public byte-level BPE vocabulary, and a Huffman tree over the token ids."""

import base64
import heapq
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from caseloom.llm.arrays import lengths_to_offsets, concat_ranges

# Matches runs of letters, digits or other symbols. Only the first run in a word includes the leading space.
PRETOKENIZE_PATTERN = r" ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+"


class SubwordVocabulary:
    """A vocabulary loaded from a ``.tiktoken`` rank file, plus an end-of-text token id, ``end``."""

    def __init__(self, rank_file: str):
        lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.end = max(self._ranks.values()) + 1
        self._begins_word = np.zeros(self.end, bool)
        self._begins_word[
            [rank for token, rank in self._ranks.items() if token.startswith(b" ")]
        ] = True
        self._encoding = None

    def __len__(self) -> int:
        return self.end + 1

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_encoding": None}

    def spell(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize ``words`` and return the concatenated token ids and the word boundary offsets."""
        if self._encoding is None:
            self._encoding = tiktoken.Encoding(
                "ranks",
                pat_str=PRETOKENIZE_PATTERN,
                mergeable_ranks=self._ranks,
                special_tokens={},
            )
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string())), " "
        )[0].as_py()
        token_ids = self._encoding.encode_to_numpy(
            f" {joined}" if joined else "", disallowed_special=()
        ).astype(np.int32)
        return token_ids, np.append(
            np.flatnonzero(self._begins_word[token_ids]), len(token_ids)
        )

    def encode(
        self,
        words: pa.DictionaryArray,
        offsets: np.ndarray,
        token_cache: pa.ListArray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end`` appended to each text, and the token count per text.

        Each distinct word is tokenized once, or skipped if ``token_cache`` has ids at its dictionary index.
        """
        token_cache = (
            pa.nulls(len(words.dictionary), pa.list_(pa.int32()))
            if token_cache is None
            else token_cache
        )
        cached_ids = token_cache.flatten().to_numpy()
        miss_indices = pc.indices_nonzero(token_cache.is_null()).to_numpy()
        new_ids, new_offsets = self.spell(words.dictionary.take(miss_indices))
        token_counts = (
            token_cache.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        )
        starts = lengths_to_offsets(token_counts)
        starts[miss_indices], token_counts[miss_indices] = len(
            cached_ids
        ) + new_offsets[:-1], np.diff(new_offsets)

        indices = words.indices.to_numpy()
        lengths = token_counts.take(indices)
        text_offsets = lengths_to_offsets(lengths)[offsets]
        token_ids = np.concatenate([cached_ids, new_ids]).take(
            concat_ranges(starts.take(indices), lengths)
        )
        return (
            np.insert(token_ids, text_offsets[1:], self.end),
            np.diff(text_offsets) + 1,
        )


class HuffmanTree:
    """Encodes each token id as a path of binary decisions, with the shortest paths for the most frequent ids.

    The path for id ``i`` is the slice ``offsets[i]:offsets[i + 1]``. For each decision, ``nodes`` holds the
    internal node, ``signs`` the branch taken, and ``odds`` that branch's prior log-odds from the weights.
    """

    def __init__(self, weights: np.ndarray):
        n_leaves = len(weights)
        root = 2 * n_leaves - 2
        parents = np.full(root + 1, root)
        signs = np.zeros(root + 1, np.int8)
        log_odds = np.zeros(root + 1, np.float32)
        heap = sorted(zip(weights.tolist(), range(n_leaves)))
        for parent in range(n_leaves, root + 1):
            (left_weight, left), (right_weight, right) = heapq.heappop(
                heap
            ), heapq.heappop(heap)
            parents[left] = parents[right] = parent
            signs[left], signs[right] = -1, 1
            log_odds[left], log_odds[right] = np.log(
                left_weight / right_weight
            ), np.log(right_weight / left_weight)
            heapq.heappush(heap, (left_weight + right_weight, parent))

        levels = [np.arange(n_leaves)]
        while (levels[-1] != root).any():
            levels.append(parents[levels[-1]])
        paths = np.stack(levels, axis=1)
        path_nodes = paths[paths != root]
        self.offsets = lengths_to_offsets((paths != root).sum(axis=1))
        self.nodes = (parents[path_nodes] - n_leaves).astype(np.int32)
        self.signs = signs[path_nodes]
        self.odds = log_odds[path_nodes]
