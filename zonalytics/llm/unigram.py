"""Token counts under a unigram vocabulary, without building tokens.

A unigram tokenizer splits a text into the pieces whose scores have the
greatest sum.  Here an Aho-Corasick automaton lists all vocabulary pieces in a
word, and dynamic programming over their ends carries only the best score and
its number of pieces.  Ties go to the longest last piece, as in the tokenizer:
it looks at earlier starts first and changes its mind only for a better score.

White space is written as ``▁``.  Where no piece of the vocabulary
continues from another character into white space, every word can be counted
alone, and each distinct word is counted once per worker.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalytics.llm.rows import Known, kept_in_worker, slices

SPACE = "▁"
#: How far below the lowest piece a character outside the vocabulary scores.
UNKNOWN_PENALTY = 10.0


class PieceCounter:
    """Counts pieces of texts for a vocabulary of (piece, score).

    With ``bytes_for_unknown``, a character outside the vocabulary counts as
    its UTF-8 bytes; otherwise a run of such characters is one piece.
    """

    def __init__(self, vocabulary: list[tuple[str, float]], bytes_for_unknown: bool = True):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece and piece not in self.automaton:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((s for _, s in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.bytes_for_unknown = bytes_for_unknown
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _ in vocabulary)
        fuses = not bytes_for_unknown and SPACE not in self.automaton  # runs of unknown characters may join words
        self.word = re.compile(".+" if crossing or fuses else f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.DOTALL)
        self.known = Known()

    def _count(self, text: str) -> int:
        size = len(text)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(size)]
        single = bytearray(size)
        for end, found in self.automaton.iter(text):
            ending[end].append(found)
            single[end] |= found[0] == 1
        score, count, unknown = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        for end, pieces in enumerate(ending):
            best = None
            for length, value in sorted(pieces, reverse=True):  # the earliest start comes first
                total = score[end + 1 - length] + value
                if best is None or total > best:
                    best, start = total, end + 1 - length
            if not single[end]:
                total = score[end] + self.unknown
                if best is None or total > best:
                    best, start = total, -1
            score[end + 1] = best
            if start >= 0:
                count[end + 1] = count[start] + 1
            elif self.bytes_for_unknown:
                count[end + 1] = count[end] + len(text[end].encode("utf-8", "surrogatepass"))
            else:
                unknown[end + 1] = True
                count[end + 1] = count[end] + (not unknown[end])
        return count[size]

    def count(self, text: str) -> int:
        """Pieces of a text whose white space is written as in the vocabulary."""
        words = self.word.findall(text)
        for word in self.known.missing([words]):
            self.known.values[word] = self._count(word)
        return sum(map(self.known.values.__getitem__, words))


def read_vocabulary(path: str) -> PieceCounter:
    """Counter for the pieces and scores in a SentencePiece model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usable = [i for i in range(model.vocab_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    has_bytes = any(model.is_byte(i) for i in range(model.vocab_size()))
    return PieceCounter([(model.id_to_piece(i), model.get_score(i)) for i in usable], has_bytes)


def count_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_chars, n_tokens) of every row of ``docs``.

    As the tokenizer does, a space is put before a text that isn't empty.
    Null and empty texts have no tokens; repeated rows get equal results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = kept_in_worker(f"unigram {model_path}", lambda: read_vocabulary(model_path)).count
        for batch in slices(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            counts = [count(SPACE + t.replace(" ", SPACE)) if t else 0 for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(counts, pa.int64())],
                ["id", "n_chars", "n_tokens"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_chars bigint, n_tokens bigint").withColumnRenamed("id", id_col)
