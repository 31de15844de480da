"""Tokenizer loaders, and an encoder that deduplicates and caches words before tokenizing them."""

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cupel.llm.words import list_array, segment_sums

# Size limit of the per-task cache of encoded words. No eviction: frequent words appear early.
REMEMBERED_BYTES = 32 * 2**20

# Possible UTF-8 lead bytes of whitespace. A word starts at a space followed by any other byte.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_WORD_START_BYTE = ~np.isin(np.arange(256), list(_WHITESPACE_LEAD_BYTES))
_MULTI_WORD_TOKEN = re.compile(b"[^ ] (?![%s])" % re.escape(_WHITESPACE_LEAD_BYTES))

# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Pre-tokenization regex that a byte-level tokenizer applies before merging.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Short Latin, Greek or Cyrillic strings, whose character classes agree across Unicode versions.
_SIMPLE_WORD_PATTERN = re.compile(r"[\x00-žΑ-ωЀ-џ]{1,100}")


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each token id, and a factory that loads the encoder inside a task.

    The encoder expects text with a leading space and adds no special tokens.
    """

    token_bytes: pa.Array
    load: Callable[[], Callable[[str], list[int]]]

    def spans_words(self) -> bool:
        """Return whether any token crosses a word boundary."""
        return any(map(_MULTI_WORD_TOKEN.search, self.token_bytes.to_pylist()))


@dataclass(frozen=True)
class Tokens:
    """The flattened tokens of a batch of texts. `ends` are byte offsets cumulative across texts."""

    ids: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray


def load_byte_level_bpe(file: str) -> Vocabulary:
    """Load a `tokenizers` JSON file. Special token strings are encoded as plain text."""
    tokenizer_json = Path(file).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = {0x100 + index: byte for index, byte in enumerate(unprintable)}
    id_to_token = {token_id: token for token, token_id in tokenizer.get_vocab().items()}
    decoded = (
        id_to_token.get(token_id, "").translate(byte_decoder)
        for token_id in range(max(id_to_token) + 1)
    )
    token_bytes = pa.array(
        [token.encode("latin-1", "replace") for token in decoded], pa.binary()
    )
    num_mergeable = _count_rank_mergeable_ids(tokenizer)

    def load_encoder() -> Callable[[str], list[int]]:
        task_tokenizer = Tokenizer.from_str(tokenizer_json)
        task_tokenizer.encode_special_tokens = True
        task_tokenizer.no_truncation()
        task_tokenizer.no_padding()

        def encode_by_merges(text: str) -> list[int]:
            return task_tokenizer.encode(text, add_special_tokens=False).ids

        if not num_mergeable:
            return encode_by_merges
        ranks = {
            token: rank
            for rank, token in enumerate(token_bytes[:num_mergeable].to_pylist())
        }
        encode_by_ranks = tiktoken.Encoding(
            "ranks", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        return lambda text: (
            encode_by_ranks(text)
            if _SIMPLE_WORD_PATTERN.fullmatch(text)
            else encode_by_merges(text)
        )

    return Vocabulary(token_bytes, load_encoder)


def load_sentencepiece(file: str) -> Vocabulary:
    """Load a SentencePiece model. The model must add its own leading space (dummy prefix)."""
    model_proto = Path(file).read_bytes()

    def load_encoder() -> Callable[[str], list[int]]:
        processor = SentencePieceProcessor(model_proto=model_proto)
        return lambda text: processor.encode(text[1:])

    model = SentencePieceProcessor(model_proto=model_proto)
    pieces = model.id_to_piece(list(range(len(model))))
    token_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )
        for piece_id, piece in enumerate(pieces)
    ]
    return Vocabulary(pa.array(token_bytes, pa.binary()), load_encoder)


class JointEncoder:
    """Encodes each text, prefixed with a space, with several vocabularies inside a task.

    If no token crosses a word boundary, a text's tokens are the concatenation of its words' tokens,
    so only words missing from the task's cache are passed to the tokenizers.
    """

    def __init__(self, vocabularies: Sequence[Vocabulary]):
        self._vocabularies = vocabularies
        self._encoders = [vocabulary.load() for vocabulary in vocabularies]
        self._sizes = [pc.binary_length(v.token_bytes).to_numpy() for v in vocabularies]
        self._by_word = not any(vocabulary.spans_words() for vocabulary in vocabularies)
        self._known = self._encoded(pa.array([], pa.string()))

    def encode(self, texts: pa.Array) -> list[Tokens]:
        """Encode texts. A text gets no tokens if it is null, empty or fails any round trip."""
        words, lengths = self._words(texts)
        dict_encoded = words.dictionary_encode()
        table, row_indices = self._looked_up(dict_encoded.dictionary)
        rows = row_indices[dict_encoded.indices.to_numpy()]
        is_lossy_word = ~table["spelled"].to_numpy(zero_copy_only=False)
        round_trips = segment_sums(is_lossy_word[rows], lengths) == 0
        rows, lengths = rows[np.repeat(round_trips, lengths)], lengths * round_trips

        def gather_tokens(vocab_index: int) -> Tokens:
            id_lists = table.column(vocab_index).take(rows)
            ids = id_lists.flatten().to_numpy()
            tokens_per_word = id_lists.value_lengths().to_numpy()
            return Tokens(
                ids,
                np.cumsum(self._sizes[vocab_index][ids]),
                segment_sums(tokens_per_word, lengths),
            )

        return [
            gather_tokens(vocab_index) for vocab_index in range(len(self._encoders))
        ]

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into space-prefixed words. Return the words and each text's word count."""
        texts = texts.cast(pa.string()).fill_null("")
        prefixed = pc.binary_join_element_wise(
            pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
        )
        offsets = np.append(0, np.cumsum(pc.binary_length(prefixed).to_numpy()))
        buffer = prefixed.buffers()[2]
        data = np.frombuffer(buffer, np.uint8, offsets[-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._by_word:
            spaces = np.flatnonzero(data[1:-1] == ord(" ")) + 1
            is_boundary[
                spaces[
                    (data[spaces - 1] != ord(" "))
                    & _IS_WORD_START_BYTE[data[spaces + 1]]
                ]
            ] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), buffer
        )
        return words, np.diff(np.searchsorted(boundaries, offsets))

    def _looked_up(self, words: pa.Array) -> tuple[pa.RecordBatch, np.ndarray]:
        """Look up distinct `words`, encoding cache misses. Return the table and each word's row."""
        match_indices = pc.index_in(self._known["word"], words).fill_null(-1).to_numpy()
        row_indices = np.full(len(words), -1)
        row_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        cache_misses = np.flatnonzero(row_indices < 0)
        row_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        table = pa.concat_batches(
            [self._known, self._encoded(words.take(cache_misses))]
        )
        if table.nbytes <= REMEMBERED_BYTES:
            self._known = table
        return table, row_indices

    def _encoded(self, words: pa.Array) -> pa.RecordBatch:
        """Return one id column per vocabulary, `word`, and `spelled` (true if all round-trip)."""
        word_list = words.to_pylist()
        round_trips = pa.repeat(True, len(words))
        columns = {}
        for vocabulary, encode in zip(self._vocabularies, self._encoders, strict=True):
            ids = pa.array(
                map(encode, word_list), pa.list_(pa.int32()), size=len(word_list)
            )
            token_bytes = list_array(
                vocabulary.token_bytes.take(ids.flatten()), ids.value_lengths()
            )
            round_trips = pc.and_(
                round_trips,
                pc.equal(pc.binary_join(token_bytes, b""), words.cast("binary")),
            )
            columns[f"ids_{len(columns)}"] = ids
        return pa.record_batch({**columns, "word": words, "spelled": round_trips})


def _count_rank_mergeable_ids(tokenizer: Tokenizer) -> int:
    """Return the number of ids that can be merged by rank (faster for single words), or 0 if none.

    Merging by rank yields the same tokens if the tokenizer only splits and merges, the ids follow
    merge order, and each token's own bytes merge back into that token.
    """
    config = json.loads(tokenizer.to_str())
    expected_pre_tokenizer = {"type": "ByteLevel", "use_regex": True}
    is_plain_bpe = (
        not config["normalizer"]
        and expected_pre_tokenizer.items() <= (config["pre_tokenizer"] or {}).items()
        and all(token["special"] for token in config["added_tokens"])
    )
    merged_tokens = ["".join(pair) for pair in config["model"].get("merges", [])]
    encoded_ids = (
        [token.id for token in tokenizer.model.tokenize(text)] for text in merged_tokens
    )
    is_in_merge_order = all(
        ids == [rank] for rank, ids in enumerate(encoded_ids, start=256)
    )
    return (
        256 + len(merged_tokens)
        if is_plain_bpe and merged_tokens and is_in_merge_order
        else 0
    )
