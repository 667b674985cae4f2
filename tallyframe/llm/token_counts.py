"""Number of tokens of a text under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton finds all pieces that end at each character, and a Viterbi pass
carries only the best score and its number of pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyframe.llm.text import batches

SPACE = "▁"
_PART = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0


def read_pieces(model_file: str) -> dict[str, float]:
    """Pieces and scores of a SentencePiece vocabulary, without control, byte and unknown pieces."""
    model = SentencePieceProcessor(model_file=model_file)
    special = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
    return {model.id_to_piece(i): model.get_score(i) for i in range(len(model)) if not any(f(i) for f in special)}


class TokenCounter:
    """Counts the pieces of the best-scoring segmentation.

    Of segmentations with equal scores, the one whose last piece starts first wins, as in
    unigram tokenizers. A character that no piece covers counts as many tokens as it has UTF-8
    bytes. Pieces must not have a space inside, so words can be counted apart and remembered.
    """

    def __init__(self, pieces: dict[str, float]):
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("a piece has a space inside")
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece in pieces if len(piece) == 1}
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def count_part(self, part: str) -> int:
        """Pieces of one word with the spaces before it."""
        best: list[tuple[float, int] | None] = [(0.0, 0)] + [None] * len(part)
        ending: list[list[tuple[int, float]]] = [[] for _ in part]
        for end, piece in self.automaton.iter(part):
            ending[end].append(piece)
        for end, pieces in enumerate(ending, 1):
            top = None
            for length, score in sorted(pieces, reverse=True):
                before, count = best[end - length]
                if top is None or before + score > top[0]:
                    top = (before + score, count + 1)
            if part[end - 1] not in self.single:
                before, count = best[end - 1]
                if top is None or before + self.unknown > top[0]:
                    top = (before + self.unknown, count + len(part[end - 1].encode()))
            best[end] = top
        return best[-1][1]

    def __call__(self, text: str) -> int:
        """Tokens of a text, which is read with a space before it; an empty text has none."""
        total = 0
        for part in _PART.findall(SPACE + text.replace(" ", SPACE)) if text else ():
            count = self.known.get(part)
            if count is None:
                if len(self.known) > 500_000:
                    self.known.clear()
                count = self.known[part] = self.count_part(part)
            total += count
        return total


def count_tokens(documents: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row of ``documents`` (``doc_id``, ``text``).

    The whole text counts; a null text has no tokens. The vocabulary is sent to every executor.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(pieces)

    def counted(records: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(vocabulary.value)
        for record in batches(records):
            totals = [counter(text or "") for text in record.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([record.column(0), pa.array(totals, pa.int64())], names=["doc_id", "n_tokens"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(counted, "doc_id long, n_tokens long")
