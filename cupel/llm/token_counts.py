"""Count the tokens of a unigram tokenizer without generating the token sequences.

The best segmentation of a pre-token follows from the best segmentations of its prefixes. Each task
therefore inserts the distinct pre-tokens of a chunk into a trie, level by level, and computes the
Viterbi forward score once per node, however many pre-tokens share that prefix. A pre-token's
terminal node holds its token count, and a text's count is the sum over its pre-tokens.
"""

import math
import os
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from cupel.errors import SettingError
from cupel.llm.words import Words, apply_text_udf, start_offsets
from cupel.sources.files import read_input

WORD_START = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"

# Penalty for an out-of-vocabulary character relative to the rarest piece, in nats.
UNKNOWN_PENALTY = 10.0

# Longer pre-tokens would not share their trie branch, so they are processed individually.
SHARED_DEPTH = 256

_CHARACTER_BITS = 21
_DEAD_STATE = -1


@dataclass(frozen=True)
class TrieLevel:
    """The trie nodes at one depth, and the pre-tokens that terminate at that depth."""

    parents: np.ndarray
    characters: np.ndarray
    ended: np.ndarray
    terminals: np.ndarray


def build_trie_levels(pretokens: list[str]) -> Iterator[TrieLevel]:
    """Yield the trie levels for non-empty strings, with nodes sorted by parent and character."""
    code_points = np.frombuffer("".join(pretokens).encode("utf-32-le"), np.uint32)
    remaining = np.fromiter(map(len, pretokens), np.int64, len(pretokens))
    indices = np.arange(len(remaining))
    cursors = start_offsets(remaining)
    nodes = np.zeros_like(remaining)
    while len(indices):
        edges, nodes = np.unique(
            nodes << _CHARACTER_BITS | code_points[cursors], return_inverse=True
        )
        has_next = remaining > 1
        yield TrieLevel(
            *np.divmod(edges, 1 << _CHARACTER_BITS),
            indices[~has_next],
            nodes[~has_next]
        )
        indices = indices[has_next]
        cursors = cursors[has_next] + 1
        nodes = nodes[has_next]
        remaining = remaining[has_next] - 1


class UnigramCounter:
    """Token counter backed by an automaton of pieces with log probabilities. Starts in state 0."""

    def __init__(self, pieces: Mapping[str, float]):
        self._pieces = {piece: score for piece, score in pieces.items() if piece}
        self._beginnings = {
            piece[:n] for piece in pieces for n in range(1, len(piece) + 1)
        }
        self._unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        piece_scores = np.array(list(self._pieces.values()), np.float64)
        edges = []
        scores = [[-np.inf]]
        parent_offset = 0
        num_states = 1
        for level in build_trie_levels(list(self._pieces)):
            edges.append(
                level.parents + parent_offset << _CHARACTER_BITS | level.characters
            )
            scores.append(np.full(len(level.parents), -np.inf))
            scores[-1][level.terminals] = piece_scores[level.ended]
            parent_offset = num_states
            num_states = num_states + len(level.parents)
        self._edges = np.concatenate([*edges, [np.iinfo(np.int64).max]])
        self._scores = np.concatenate([*scores, [-np.inf]])

    def solve(self, pretokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count and log probability of each pre-token's best segmentation."""
        counts = np.zeros(len(pretokens), np.int64)
        scores = np.zeros(len(pretokens))
        is_short = (
            np.fromiter(map(len, pretokens), np.int64, len(pretokens)) <= SHARED_DEPTH
        )
        counts[is_short], scores[is_short] = self._solve_shared(
            [p for p in pretokens if len(p) <= SHARED_DEPTH]
        )
        for index in np.flatnonzero(~is_short):
            counts[index], scores[index] = self._solve_alone(pretokens[index])
        return counts, scores

    def _solve_shared(self, pretokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Run Viterbi over a shared trie. Each node inherits its parent's partial matches: their
        state, and the count and score of the preceding prefix. Ties go to the longest piece.
        """
        counts = np.zeros(len(pretokens), np.int64)
        scores = np.zeros(len(pretokens))
        count, score, partial_matches = np.zeros(1, np.int32), np.zeros(1), []
        for level in build_trie_levels(pretokens):
            partial_matches.append((np.zeros(len(count), np.int64), count, score))
            partial_matches = [
                tuple(array[level.parents] for array in match)
                for match in partial_matches
            ]
            count = np.zeros(len(level.parents), np.int32)
            score = np.full(len(level.parents), -np.inf)
            for states, prefix_count, prefix_score in partial_matches:
                active = np.flatnonzero(states != _DEAD_STATE)
                states[active] = self._step(states[active], level.characters[active])
                candidate_score = prefix_score[active] + self._scores[states[active]]
                is_better = candidate_score > score[active]
                count[active[is_better]] = prefix_count[active[is_better]] + 1
                score[active[is_better]] = candidate_score[is_better]
            states, prefix_count, prefix_score = partial_matches[-1]
            use_fallback = np.isinf(self._scores[states]) & (
                prefix_score + self._unknown > score
            )
            utf8_bytes = np.searchsorted(
                [0, 0x80, 0x800, 0x10000], level.characters[use_fallback], "right"
            )
            count[use_fallback] = prefix_count[use_fallback] + utf8_bytes
            score[use_fallback] = prefix_score[use_fallback] + self._unknown
            counts[level.ended] = count[level.terminals]
            scores[level.ended] = score[level.terminals]
            partial_matches = [
                match for match in partial_matches if (match[0] != _DEAD_STATE).any()
            ]
        return counts, scores

    def _solve_alone(self, pretoken: str) -> tuple[int, float]:
        count, score, partial_matches = 0, 0.0, []
        for character in pretoken:
            extended = (
                (piece + character, *prefix_stats)
                for piece, *prefix_stats in [*partial_matches, ("", count, score)]
            )
            partial_matches = [
                match for match in extended if match[0] in self._beginnings
            ]
            candidates = [
                (n + 1, s + self._pieces[p])
                for p, n, s in partial_matches
                if p in self._pieces
            ]
            if character not in self._pieces:
                candidates.append(
                    (count + len(character.encode()), score + self._unknown)
                )
            count, score = max(candidates, key=lambda candidate: candidate[1])
        return count, score

    def _step(self, states: np.ndarray, characters: np.ndarray) -> np.ndarray:
        edge_keys = states << _CHARACTER_BITS | characters
        edge_indices = np.searchsorted(self._edges, edge_keys)
        return np.where(
            self._edges[edge_indices] == edge_keys, edge_indices + 1, _DEAD_STATE
        )


def count_tokens(text: Column, pieces: Mapping[str, float]) -> Column:
    """Return a struct of `n_tokens`, `n_pretokens` and `log_probability` for each full text.

    `pieces` maps each piece to its log probability. A pre-token begins at the start of the text and
    at every space, with the space replaced by U+2581. Out-of-vocabulary characters fall back to one
    token per UTF-8 byte. Null and empty texts yield zeros, and empty input yields no rows. Ties
    between segmentations are broken deterministically, so duplicate rows get the same counts.
    """
    counter = UnigramCounter(pieces)

    def count_batch(texts: pa.Array) -> dict:
        normalized = pc.replace_substring(texts, WORD_START, " ")
        words = Words.of(pc.split_pattern(normalized, " "), keep_empty=True)
        pretokens = pc.binary_replace_slice(words.distinct, 0, 0, WORD_START)
        counts, scores = counter.solve(
            pretokens.to_numpy(zero_copy_only=False).tolist()
        )
        return {
            "n_tokens": words.totals(counts),
            "n_pretokens": words.lengths,
            "log_probability": words.totals(scores),
        }

    schema = "n_tokens long, n_pretokens long, log_probability double"
    return apply_text_udf(nullif(text, lit("")), schema, lambda: count_batch)


def load_pieces(model_file: str) -> dict[str, float]:
    """Load the non-special pieces of a SentencePiece model with their log probabilities.

    Unigram models store log probabilities directly. BPE models store only merge ranks, so their
    probabilities are derived from each piece's position in the vocabulary using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    scores = [model.get_score(i) for i in ids]
    if all(score.is_integer() for score in scores):
        harmonic = sum(1 / rank for rank in range(1, len(ids) + 1))
        scores = [-math.log(rank * harmonic) for rank in range(1, len(ids) + 1)]
    return dict(zip(map(model.id_to_piece, ids), scores, strict=True))


def document_token_counts(
    spark: SparkSession, data_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Count the tokens in every document. The default model is read from `$TOKENIZER_DIR`."""
    if model_file is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise SettingError("give a model file, or set TOKENIZER_DIR")
        model_file = str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL)
    docs = read_input(spark, data_dir, "documents", ["doc_id", "text"])
    counts = count_tokens(col("text"), load_pieces(model_file))
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")
