"""Count the tokens of documents under a unigram vocabulary without keeping the tokens.

A unigram tokenizer splits a word into the pieces with the highest total
score.  The words of a batch are put in order, which is a depth-first walk of
their trie: the best scores of a shared prefix are worked out once and used by
every word below it; each word's end keeps its number of tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from paytrail.llm import words as W
from paytrail.llm.segments import SegmentTable, ship

BLANK = "▁"


def ranked_scores(pieces: list[str]) -> dict[str, int]:
    """Scores of a vocabulary that is listed from frequent to rare: the logarithm of Zipf's law, in millionths.

    Whole numbers add up exactly, so ties are real ties on every machine.
    """
    total = sum(1 / r for r in range(1, len(pieces) + 1))
    return {p: round(-1e6 * math.log(r * total)) for r, p in enumerate(pieces, 1)}


class UnigramCounter:
    """Tokens of words under piece scores.

    The best split has the highest total score and, on a tie, the fewest
    tokens.  A character outside the vocabulary is a token of its own with a
    score below all others.
    """

    def __init__(self, scores: dict[str, int]):
        self._scores = scores
        self._longest = max(map(len, scores), default=1)
        self._unknown = min(scores.values(), default=0) - 10_000_000

    def counts(self, words: list[str]) -> list[int]:
        """The number of tokens of each word."""
        out, get, longest, unknown = [0] * len(words), self._scores.get, self._longest, self._unknown
        path, last = [(0, 0)], ""
        for at in sorted(range(len(words)), key=words.__getitem__):
            word = words[at]
            same = 0
            for a, b in zip(word, last):
                if a != b:
                    break
                same += 1
            del path[same + 1 :]
            for end in range(same + 1, len(word) + 1):
                score, tokens = path[end - 1]
                best = (score + get(word[end - 1], unknown), tokens - 1)
                for start in range(max(0, end - longest), end - 1):
                    own = get(word[start:end])
                    if own is not None:
                        score, tokens = path[start]
                        best = max(best, (score + own, tokens - 1))
                path.append(best)
            out[at], last = -path[-1][1], word
        return out


_counters: dict[str, SegmentTable] = {}


def _table(name: str) -> SegmentTable:
    if name not in _counters:
        library = sentencepiece.SentencePieceProcessor(model_file=SparkFiles.get(name))
        plain = [i for i in range(library.vocab_size()) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        counter = UnigramCounter(ranked_scores([library.id_to_piece(i) for i in plain]))

        def compute(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            found = counter.counts([BLANK + p.decode("utf-8", "replace") for p in pieces])
            return np.array(found, np.int64), np.ones(len(found), np.int64)

        _counters[name] = SegmentTable(compute, np.int32)
    return _counters[name]


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every whole text.

    The vocabulary file lists pieces from frequent to rare.  Null and empty
    texts have no tokens; repeated rows are counted each.
    """
    name = ship(docs.sparkSession, vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(name)
        for batch in batches:
            for block in W.blocks(batch["text"]):
                w = W.words(block)
                hashes = W.hash_spans(block.data, w.starts, w.ends)
                places = table.find(hashes, lambda i: block.data[w.starts[i] : w.ends[i]].tobytes())
                sums = np.concatenate([[0], np.cumsum(table.values[table.offsets[places]], dtype=np.int64)])
                columns = {"doc_id": W.part(batch["doc_id"], block), "n_words": pa.array(np.diff(w.rows), pa.int64())}
                yield pa.record_batch(columns | {"n_tokens": pa.array(np.diff(sums[w.rows]), pa.int64())})

    return W.texts_of(docs).mapInArrow(run, "doc_id long, n_words long, n_tokens long")
