"""Token counting for a unigram vocabulary, using the Viterbi algorithm over a trie.

The best segmentation of a prefix does not depend on what follows it, so each task inserts its
distinct pre-tokens into a trie and computes the forward score and its token count once per node.
A pre-token's count is stored at its terminal node. No shuffle is required.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripgauge.llm.batches import slice_batches_by_size
from tripgauge.llm.frames import text_bytes
from tripgauge.llm.vocabularies import read_vocabulary

WORD_START = "▁"

_UNKNOWN_PENALTY = 10.0
_MATCH_CACHE_SIZE = 200_000

# For very long pre-tokens, the middle of the path is evicted once scored. Counts are unaffected.
_SHARED_DEPTH = 64
_MAX_PATH_LENGTH = 4096


def count_tokens(
    docs: DataFrame, pieces: Mapping[str, float], trie_mb: int = 16
) -> DataFrame:
    """Return ``doc_id``, ``n_pre_tokens``, ``n_tokens`` and ``log_probability`` for each document.

    ``pieces`` maps vocabulary pieces to log-probabilities. Text is split on every space, and each
    pre-token is prefixed with `WORD_START`. Out-of-vocabulary characters fall back to one token per
    UTF-8 byte. Ties between segmentations are broken by the longest final piece. Each trie covers
    about ``trie_mb`` megabytes of text.

    Null and empty texts have zero tokens. Duplicate rows and rows with null IDs each produce an
    output row. Other columns are ignored.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(dict(pieces))

    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matcher = PieceMatcher(broadcast_vocab.value)
        for batch in slice_batches_by_size(batches, "text", trie_mb):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"]}
                | _compute_token_stats(batch["text"], matcher)
            )

    return docs.select(
        col("doc_id").cast("bigint"), text_bytes().alias("text")
    ).mapInArrow(
        count_partition_tokens,
        "doc_id bigint, n_pre_tokens bigint, n_tokens bigint, log_probability double",
    )


def unigram_pieces(spark: SparkSession, model_path: str) -> dict[str, float]:
    """Load the pieces of a SentencePiece model with their log-probabilities.

    BPE models store integer ranks instead, which are converted to probabilities using Zipf's law.
    The resulting counts come from unigram segmentation and only approximate the BPE model's counts.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_proto=read_vocabulary(spark, model_path)
    )
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    normalizer = math.fsum(1 / rank for rank in range(1, len(scores) + 1))
    ranked = sorted(scores, key=scores.get, reverse=True)
    return {piece: -math.log(rank * normalizer) for rank, piece in enumerate(ranked, 1)}


def score_trie(
    pre_tokens: Iterable[str], matcher: PieceMatcher
) -> Iterator[tuple[float, int]]:
    """Insert sorted pre-tokens into a trie and yield the best score and token count for each.

    In sorted order, each pre-token branches off the previous one's path and completed branches are
    never revisited. Each node is therefore scored once, and only the current path stays in memory.
    """
    # Nodes on the path from the root, as (forward score, token count, matcher state).
    path, previous = [(0.0, 0, "")], ""
    for pre_token in pre_tokens:
        depth = min(len(previous), _SHARED_DEPTH)
        while not pre_token.startswith(previous[:depth]):
            depth -= 1
        del path[depth + 1 :]
        state = path[-1][2]
        for character in pre_token[depth:]:
            state, matches = matcher[state + character]
            best_score = -math.inf
            for offset, piece_score, piece_tokens in matches:
                score, tokens, _ = path[offset]
                if score + piece_score > best_score:
                    best_score = score + piece_score
                    best_tokens = tokens + piece_tokens
            path.append((best_score, best_tokens, state))
            if len(path) > _MAX_PATH_LENGTH:
                del path[_SHARED_DEPTH + 1 : -matcher.longest]
        previous = pre_token
        yield path[-1][:2]


class PieceMatcher(dict):
    """Cached lookup of the pieces ending at a character, keyed by the state plus that character.

    The state is the longest trailing text that is a proper prefix of a piece. Each value holds the
    next state and the matches as (negated length, score, token count), longest first.
    """

    def __init__(self, pieces: Mapping[str, float]) -> None:
        self.longest = max(map(len, pieces), default=1)
        self._pieces = pieces
        self._openings = {piece[:end] for piece in pieces for end in range(len(piece))}
        self._unknown = min(pieces.values(), default=0.0) - _UNKNOWN_PENALTY

    def __missing__(self, recent: str) -> tuple[str, list[tuple[int, float, int]]]:
        suffixes = [recent[start:] for start in range(len(recent))]
        matches = [
            (-len(text), self._pieces[text], 1)
            for text in suffixes
            if text in self._pieces
        ]
        if recent[-1] not in self._pieces:
            matches.append((-1, self._unknown, len(recent[-1].encode())))
        if len(self) >= _MATCH_CACHE_SIZE:
            self.clear()
        next_state = next(filter(self._openings.__contains__, suffixes), "")
        return self.setdefault(recent, (next_state, matches))


def _compute_token_stats(
    texts: pa.Array, matcher: PieceMatcher
) -> dict[str, np.ndarray]:
    pre_tokens = pc.split_pattern(texts, " ")
    encoded = pre_tokens.flatten().dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    words = encoded.dictionary.take(order).to_pylist()
    scored = score_trie(
        (WORD_START + word.decode(errors="replace") for word in words), matcher
    )
    word_stats = np.empty(len(words), [("score", np.float64), ("tokens", np.int64)])
    word_stats[order] = np.fromiter(scored, word_stats.dtype)

    offsets = pre_tokens.offsets.to_numpy()
    has_text = pc.binary_length(texts).to_numpy() > 0

    def sum_per_text(field: str) -> np.ndarray:
        sums = np.add.reduceat(
            word_stats[field][encoded.indices.to_numpy()], offsets[:-1]
        )
        return np.where(has_text, sums, 0)

    return {
        "n_pre_tokens": np.diff(offsets).astype(np.int64) * has_text,
        "n_tokens": sum_per_text("tokens"),
        "log_probability": sum_per_text("score"),
    }
