"""Detect license notices using dictionary compression and word-level alignment.

Candidate blocks are the word ranges around trigger keywords. Each block is compressed with
Zstandard once without a dictionary and once with each template as a raw dictionary. A block that
contains a template saves about as many bytes as the template itself would. The templates with the
highest savings are then aligned with the block word by word. A notice is confirmed only if all
differences are in the template's variable parts, its license identifier has no extra suffix, and
the rest of its sentence does not negate or restrict it.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_sort, col

from cupel.errors import SettingError
from cupel.llm.license_notices import (
    TRIGGER_KEYWORDS,
    PRECEDING_HEDGE_WORDS,
    FOLLOWING_RESTRICTION_WORDS,
    NOTICE_TEMPLATES,
)
from cupel.llm.words import apply_text_udf
from cupel.sources.files import read_input

FINDINGS_SCHEMA = (
    "array<struct<license: string, start: int, end: int, saved_bytes: int, confirmed: boolean, "
    "differences: array<string>>>"
)
_FINDING_TYPE = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "saved_bytes": pa.int32(),
        "confirmed": pa.bool_(),
        "differences": pa.list_(pa.string()),
    }
)
_WORD = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_VARIABLE_PART = re.compile(r"\[([^\[\]]*\|[^\[\]]*)\]")
_NAME_WILDCARD_PATTERN = (
    rf"(?:(?!(?:{'|'.join(sorted(FOLLOWING_RESTRICTION_WORDS))}) )\S+ ){{1,8}}"
)
# A sentence ends at terminal punctuation, a blank line, or a line starting with a capitalised word.
_SENTENCE_END = re.compile(r"[.!?;](?=\W|\Z)|\n(?=[^\w\n]*+(?:\n|[A-Z][a-z]|SPDX))")
_JOINERS = ("-", "_", ".", "+")

# The lowest level at which Zstandard searches for matches as short as three bytes.
_COMPRESSION_LEVEL = 14


@dataclass(frozen=True)
class _Match:
    template: "_Template"
    first: int
    last: int
    edits: int
    saved: int


class _Template:
    def __init__(self, license_id: str, template_text: str):
        self.license = license_id
        self.words = _tokenise_words(render_default_text(template_text))
        self.introduces_terms = template_text.endswith(":")
        parts = (part.split("|") for part in _VARIABLE_PART.split(template_text))
        self._allowed = "".join(
            f"(?:{'|'.join(map(_variant_to_regex, variants))})" for variants in parts
        )
        content = _encode_words(self.words)
        raw_dict = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self.compressor = zstandard.ZstdCompressor(
            level=_COMPRESSION_LEVEL, dict_data=raw_dict
        )

    def allows(self, words: Sequence[str]) -> bool:
        """Return whether `words` differs from the default text only in variable parts."""
        return re.fullmatch(self._allowed, " ".join([*words, ""])) is not None

    def align(self, words: np.ndarray) -> tuple[int, int, int]:
        """Return (start, end, edit distance) for the range of `words` closest to the template."""
        # Each DP cell packs the edit distance into the high bits and the start into the low bits.
        edit_cost = 1 << 32
        columns = np.arange(len(words) + 1)
        row = columns.copy()
        for word in self.words:
            costs = row + edit_cost
            costs[1:] = np.minimum(costs[1:], row[:-1] + edit_cost * (words != word))
            row = (
                np.minimum.accumulate(costs - columns * edit_cost) + columns * edit_cost
            )
        end = len(words) - int(np.argmin(row[::-1] >> 32))
        return int(row[end] % edit_cost), end, int(row[end] >> 32)


class _SentenceContext:
    """Sentence boundaries, hedge words and restriction words around the notices in one text."""

    def __init__(self, text: str, word_matches: list[re.Match], words: list[str]):
        self._text = text
        self._found = word_matches
        self._words = words
        self._ends = [
            -1,
            *(end.start() for end in _SENTENCE_END.finditer(text)),
            len(text),
        ]
        # Tokenisation splits the "n't" of a contraction into a separate "t"; normalise it to "not".
        self._meant = [
            "not" if word == "t" and self._gap(index) in ("'", "’") else word
            for index, word in enumerate(words)
        ]
        self._doubts = [
            index
            for index, word in enumerate(self._meant)
            if word in PRECEDING_HEDGE_WORDS
        ]
        self._limits = [
            index
            for index, word in enumerate(self._meant)
            if word in FOLLOWING_RESTRICTION_WORDS
        ]

    def objections(self, match: _Match) -> tuple[list[str], list[str]]:
        """Return the words before and after a match that prevent it from being confirmed."""
        word_matches = self._found
        first = match.first
        last = match.last
        start = self._ends[bisect_right(self._ends, word_matches[first].start()) - 1]
        end = self._ends[bisect_left(self._ends, word_matches[last - 1].end())]
        hedge_pos = bisect_left(self._doubts, first)
        restriction_pos = bisect_left(self._limits, last)
        before = [
            i
            for i in self._doubts[max(hedge_pos - 1, 0) : hedge_pos]
            if word_matches[i].start() > start
        ]
        if self._gap(first) == "-" and self._words[first - 1] in ("non", "un"):
            before.append(first - 1)
        suffix_end = last
        while self._gap(suffix_end) in _JOINERS:
            suffix_end += 1
        after = self._words[last:suffix_end]
        if not after and not match.template.introduces_terms:
            next_restriction = self._limits[restriction_pos : restriction_pos + 1]
            after = [
                self._meant[index]
                for index in next_restriction
                if word_matches[index].end() <= end
            ]
            after += ["?"] * self._text.startswith("?", end)
        return [self._meant[index] for index in before], after

    def _gap(self, index: int) -> str | None:
        """Return the separator between the word at `index` and the previous word."""
        if not 0 < index < len(self._found):
            return None
        return self._text[self._found[index - 1].end() : self._found[index].start()]


class LicenseScanner:
    """Scan one text at a time. Built once per task because its compressors are not serialisable."""

    def __init__(
        self,
        notices: Sequence[tuple[str, str]],
        keywords: Sequence[str],
        min_saving: float,
        max_difference: float,
    ):
        self._cues = tuple(keywords)
        self._plain = zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL)
        self._templates = [_Template(*notice) for notice in notices]
        self._max_difference = max_difference
        self._needed = [
            min_saving * self._saving(t, _encode_words(t.words))
            for t in self._templates
        ]
        keyword_distances = [
            self._farthest_from_cue(template) for template in self._templates
        ]
        self._reach = int(max(keyword_distances, default=0) * (1 + max_difference)) + 1
        self._overlap = 2 * max(
            (len(template.words) for template in self._templates), default=1
        )

    def scan(self, text: str) -> list[dict]:
        word_matches = list(_WORD.finditer(text))
        words = [word[0].lower() for word in word_matches]
        matches = [
            m for span in self._blocks(words) for m in self._matches(words, *span)
        ]
        if not matches:
            return []
        context = _SentenceContext(text, word_matches, words)
        covered = np.zeros(len(words), bool)
        findings = []
        # Resolve overlaps by keeping the notice with the most matching words and fewest edits.
        for match in sorted(matches, key=_match_sort_key):
            if not covered[match.first : match.last].any():
                covered[match.first : match.last] = True
                notice_words = words[match.first : match.last]
                before, after = context.objections(match)
                findings.append(
                    {
                        "license": match.template.license,
                        "start": word_matches[match.first].start(),
                        "end": word_matches[match.last - 1].end(),
                        "saved_bytes": match.saved,
                        "confirmed": match.template.allows(notice_words)
                        and not before
                        and not after,
                        "differences": _diff_words(
                            match.template.words, [*before, *notice_words, *after]
                        ),
                    }
                )
        return sorted(findings, key=lambda finding: finding["start"])

    def _blocks(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """Yield the word ranges around trigger keywords.

        Long ranges are split into overlapping blocks so that any notice fits entirely in one.
        """
        keyword_indices = np.flatnonzero(
            [word.startswith(self._cues) for word in words]
        )
        for cluster in np.split(
            keyword_indices,
            np.flatnonzero(np.diff(keyword_indices) > 2 * self._reach) + 1,
        ):
            if len(cluster):
                first = max(cluster[0] - self._reach, 0)
                last = cluster[-1] + self._reach + 1
                for start in range(
                    first, max(last - self._overlap, first + 1), self._overlap
                ):
                    yield start, min(start + 2 * self._overlap, last)

    def _matches(self, words: list[str], start: int, end: int) -> Iterator[_Match]:
        content = _encode_words(words[start:end])
        baseline_size = len(self._plain.compress(content))
        savings = [
            baseline_size - len(t.compressor.compress(content)) for t in self._templates
        ]
        vocabulary = set(words[start:end])
        for index in np.argsort(savings, kind="stable")[::-1]:
            template, saved_bytes = self._templates[index], savings[index]
            max_edits = int(self._max_difference * len(template.words))
            missing_count = sum(word not in vocabulary for word in template.words)
            if saved_bytes < self._needed[index] or missing_count > max_edits:
                continue
            block = np.array(words[start:end], object)
            while True:
                first, last, edits = template.align(block)
                if edits > max_edits:
                    break
                yield _Match(template, start + first, start + last, edits, saved_bytes)
                block[first:last] = ""

    def _saving(self, template: _Template, content: bytes) -> int:
        return len(self._plain.compress(content)) - len(
            template.compressor.compress(content)
        )

    def _farthest_from_cue(self, template: _Template) -> int:
        keyword_indices = np.flatnonzero(
            [word.startswith(self._cues) for word in template.words]
        )
        return int(
            np.abs(np.arange(len(template.words))[:, None] - keyword_indices)
            .min(axis=1)
            .max()
        )


def scan_licenses(
    text: Column,
    notices: Sequence[tuple[str, str]] = NOTICE_TEMPLATES,
    *,
    keywords: Sequence[str] = TRIGGER_KEYWORDS,
    min_saving: float = 0.2,
    max_difference: float = 0.2,
) -> Column:
    """Return the license notices in each full text as an array of structs, ordered by position.

    Each finding has the `license`, the `start` and `end` character offsets, `saved_bytes`, and the
    `differences` from the template as `-word` and `+word`. Case, punctuation and line breaks are
    ignored. A template is a candidate if it saves at least `min_saving` of the bytes it saves on
    its own text, and is reported if the fraction of differing words is at most `max_difference`.
    It is `confirmed` if all differences are allowed by the template's variable parts. A negation
    or restriction in the same sentence, or a suffix on the license identifier, is also listed as a
    difference and prevents confirmation.

    Null and empty texts return an empty array, and an empty DataFrame returns no rows. Ties
    between overlapping notices are broken by bytes saved, then by earliest position. The result
    depends only on the text, so duplicate rows get identical results. Other columns are unchanged.
    """
    if not 0 <= max_difference < 1:
        raise SettingError("max_difference must be at least 0 and below 1")
    for license_id, template_text in notices:
        if not any(
            word.startswith(tuple(keywords))
            for word in _tokenise_words(render_default_text(template_text))
        ):
            raise SettingError(f"a notice of {license_id} holds none of the cues")

    keyword_pattern = f"(?:^|[^a-z0-9])(?:{'|'.join(map(re.escape, keywords))})"

    def make_batch_scanner():
        scanner = LicenseScanner(notices, keywords, min_saving, max_difference)

        def scan_batch(texts: pa.Array) -> dict:
            keyword_mask = pc.match_substring_regex(
                texts, keyword_pattern, ignore_case=True
            )
            row_flags = enumerate(keyword_mask.to_pylist())
            findings = [
                scanner.scan(texts[row].as_py()) if has_keyword else []
                for row, has_keyword in row_flags
            ]
            return {"findings": pa.array(findings, pa.list_(_FINDING_TYPE))}

        return scan_batch

    return apply_text_udf(text, f"findings {FINDINGS_SCHEMA}", make_batch_scanner)[
        "findings"
    ]


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confirmed `licenses` and all `findings` for each document."""
    docs = read_input(spark, data_dir, "documents", ["doc_id", "text"])
    scanned_df = docs.select("doc_id", scan_licenses(col("text")).alias("findings"))
    confirmed_licenses = F.filter("findings", lambda finding: finding["confirmed"])[
        "license"
    ]
    licenses = array_sort(array_distinct(confirmed_licenses))
    return scanned_df.select("doc_id", licenses.alias("licenses"), "findings")


def render_default_text(template: str) -> str:
    """Render the template using the default (first) variant of each variable part."""
    return _VARIABLE_PART.sub(lambda part: part[1].partition("|")[0], template)


def _tokenise_words(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]


def _variant_to_regex(form: str) -> str:
    return (
        _NAME_WILDCARD_PATTERN
        if form == "*"
        else "".join(f"{re.escape(word)} " for word in _tokenise_words(form))
    )


def _encode_words(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _match_sort_key(match: _Match) -> tuple:
    return (
        3 * match.edits - len(match.template.words),
        match.edits,
        -match.saved,
        match.first,
    )


def _diff_words(expected: list[str], actual: list[str]) -> list[str]:
    opcodes = SequenceMatcher(None, expected, actual, autojunk=False).get_opcodes()
    return [
        change
        for tag, i1, i2, j1, j2 in opcodes
        if tag != "equal"
        for change in (
            *(f"-{w}" for w in expected[i1:i2]),
            *(f"+{w}" for w in actual[j1:j2]),
        )
    ]
