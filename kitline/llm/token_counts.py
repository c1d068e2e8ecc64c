"""Count unigram tokens without materializing them, using Aho-Corasick matching and a count-only Viterbi pass."""

import heapq
import math
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct

from kitline.llm.frames import limit_arrow_batches, with_struct_fields
from kitline.llm.words import iter_chunks
from kitline.sources.folder import Location

# SentencePiece's whitespace marker, and its penalty for an unknown character relative to the lowest piece score.
_SPACE = "▁"
_UNKNOWN_PENALTY = 10.0

_WORD = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
_WORD_CACHE_SIZE = 1 << 18
_MAX_CACHED_WORD_LENGTH = 64


def unigram_scores(model: sentencepiece.SentencePieceProcessor) -> dict[str, float]:
    """Return the log-probability of each piece that can match text.

    A BPE model's scores are integer merge ranks. Its pieces are instead assigned probabilities by rank using
    Zipf's law, rounded so that floating-point sums are exact.
    """
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        rank: model.get_score(rank)
        for rank in range(len(model))
        if not any(check(rank) for check in special_checks)
    }
    if all(score.is_integer() for score in scores.values()):
        harmonic_sum = sum(1 / rank for rank in range(1, len(model) + 1))
        scores = {
            rank: round(-256 * math.log((rank + 1) * harmonic_sum)) / 256
            for rank in scores
        }
    return {model.id_to_piece(rank): score for rank, score in scores.items()}


class UnigramCounter:
    """Counts the tokens in a text's highest-scoring segmentation under a SentencePiece model.

    Follows the unigram tokenizer (Kudo, 2018). Ties go to the path whose last piece starts earliest. An
    out-of-vocabulary character counts as one token per UTF-8 byte if the model uses byte fallback; otherwise
    consecutive unknown characters count as a single unknown token.
    """

    def __init__(self, model_proto: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        scores = unigram_scores(self._model)
        self._falls_back_to_bytes = any(
            map(self._model.is_byte, range(len(self._model)))
        )
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY

        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._longest_piece = max(map(len, scores))
        self._alphabet = {piece for piece in scores if len(piece) == 1}

        # If no piece spans a word boundary, each word can be segmented independently.
        self._words_are_independent = _SPACE in scores and all(
            map(_WORD.fullmatch, scores)
        )
        self._count_word = lru_cache(_WORD_CACHE_SIZE)(self._viterbi)

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``, excluding BOS and EOS tokens."""
        normalised = self._model.normalize(text)
        if not self._words_are_independent:
            return self._viterbi(normalised)
        count_cached = self._count_word
        count_uncached = self._viterbi
        words = _WORD.findall(normalised)
        return sum(
            [
                (
                    count_cached(word)
                    if len(word) <= _MAX_CACHED_WORD_LENGTH
                    else count_uncached(word)
                )
                for word in words
            ]
        )

    def _viterbi(self, text: str) -> int:
        """Return the best path's token count, keeping scores and counts only as far back as the longest piece."""
        scores = deque([0.0], self._longest_piece)
        counts = deque([0], self._longest_piece)
        position = 0
        best_score = -math.inf
        best_count = 0
        unknown_run_end = -1
        for end_index, (length, score, n_tokens) in self._matches(text):
            if end_index != position:
                scores.append(best_score)
                counts.append(best_count)
                position, best_score = end_index, -math.inf
            if (candidate_score := scores[-length] + score) > best_score:
                best_score = candidate_score
                best_count = counts[-length] + n_tokens
                if not n_tokens:
                    best_count = best_count + (unknown_run_end != end_index)
                    unknown_run_end = end_index + 1
        return best_count

    def _matches(self, text: str) -> Iterator[tuple[int, tuple[int, float, int]]]:
        """Yield each match's end index, length, score and token count, ordered by end index and then longest first.

        An unknown character comes after the pieces ending at its index. Without byte fallback its token count is 0,
        because consecutive unknown characters are merged into one token.
        """
        piece_matches = self._automaton.iter(text)
        if self._alphabet.issuperset(text):
            return piece_matches
        unknown_matches = (
            (
                index,
                (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._falls_back_to_bytes else 0,
                ),
            )
            for index, character in enumerate(text)
            if character not in self._alphabet
        )
        return heapq.merge(piece_matches, unknown_matches, key=lambda match: match[0])


def count_tokens(documents: DataFrame, model_file: Location) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text`` under a SentencePiece model; 0 if null or empty.

    The model file is read on the driver and broadcast to the executors. For a unigram model the count matches the
    tokenizer's. A BPE model is approximated as a unigram vocabulary (:func:`unigram_scores`), which is within a
    few percent of the true BPE count.
    """
    limit_arrow_batches(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        Path(model_file).read_bytes()
    )

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = None
        for texts in batches:
            counter = counter or UnigramCounter(broadcast_model.value)
            counts = [
                counter.count(text.decode(errors="replace"))
                for chunk in iter_chunks(texts)
                for text in chunk
            ]
            yield pa.array(counts, pa.int64())

    n_tokens = arrow_udf(count_batch_tokens, "long")(col("text").cast("string"))
    return with_struct_fields(documents, struct(n_tokens.alias("n_tokens")))
