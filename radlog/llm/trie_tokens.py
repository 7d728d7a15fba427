"""Token counts by unigram segmentation, shared over the prefixes of words.

The distinct pre-tokens of a task are inserted in a trie.  Each node holds the
best score of any segmentation of its prefix into vocabulary pieces and the
number of pieces in it; a node is computed once from the nodes above it, so
words with a common beginning share that work, and a word's token count is
read off its last node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radlog.llm.corpus import documents
from radlog.llm.piece_tokens import MARK, marked_words, read_model

# The trie starts anew before a word once it has more nodes than this.
TRIE_NODES = 700_000
# Longest prefix with a node; what follows in a longer word is scored without the trie.
NODE_CHARS = 64


def piece_scores(model: bytes) -> dict[str, float]:
    """Unigram log-probabilities of a vocabulary whose pieces come by falling frequency (Zipf's law)."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    usable = [i for i in range(pieces.get_piece_size())
              if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]
    total = math.log(sum(1 / (n + 1) for n in range(len(usable))))
    return {pieces.id_to_piece(i): -math.log(n + 1) - total for n, i in enumerate(usable)}


class ScoreTrie:
    """Forward scores and token counts of all prefixes of the words inserted so far.

    A node is named by its prefix; it holds the best score and the negative
    number of pieces, so that of equal scores the fewest pieces are larger.
    Text without spaces is one word, however long: behind its first
    ``NODE_CHARS`` characters only the scores that a piece can reach are held.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        # Lengths to look up where a prefix ends in these three characters; two always.
        lengths: dict[str, set[int]] = {}
        for piece in scores:
            if len(piece) > 2:
                lengths.setdefault(piece[-3:], set()).add(len(piece))
        self.lengths = {end: (2, *sorted(found)) for end, found in lengths.items()}
        self.longest = max(2, *map(len, scores))
        self.unknown = min(scores.values()) - 10
        self.clear()

    def clear(self) -> None:
        self.nodes: dict[str, tuple[float, int]] = {"": (0.0, 0)}
        self.terminal: dict[str, int] = {}

    def count(self, word: str) -> int:
        """Pieces in the best segmentation of ``word``; of equal scores the fewest pieces."""
        found = self.terminal.get(word)
        if found is None:
            if len(self.nodes) > TRIE_NODES:
                self.clear()
            found = self._insert(word)
            if len(word) <= NODE_CHARS:
                self.terminal[word] = found
        return found

    def _insert(self, word: str) -> int:
        """Add the nodes that ``word`` does not share with earlier words; its number of pieces."""
        path = [self.nodes[""]]
        while len(path) <= len(word) and (node := self.nodes.get(word[:len(path)])):
            path.append(node)
        piece_score, lengths, only_two = self.scores.get, self.lengths.get, (2,)
        for end in range(len(path), len(word) + 1):
            score, count = path[-1]
            piece = piece_score(word[end - 1])
            if piece is None:  # a character outside the vocabulary is spelt in its bytes
                size = len(word[end - 1].encode())
                best = score + size * self.unknown, count - size
            else:
                best = score + piece, count - 1
            for length in lengths(word[end - 3:end], only_two) if end > 2 else range(2, end + 1):
                if length <= end and (piece := piece_score(word[end - length:end])) is not None:
                    score, count = path[-length]
                    if score + piece >= best[0]:
                        best = max(best, (score + piece, count - 1))
            path.append(best)
            if end <= NODE_CHARS:
                self.nodes[word[:end]] = best
            elif len(path) > 100 * self.longest:
                del path[:-self.longest]
        return -path[-1][1]


def count_tokens(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """``doc_id, n_words, n_tokens`` for each row of ``docs``.

    Null and empty texts have no words and no tokens.  Repeated rows are
    counted as often as they come; an empty table gives an empty result;
    columns other than ``doc_id`` and ``text`` are not used.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = ScoreTrie(scores)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column("text"):
                text = text.as_py()
                found = [MARK + w.replace(" ", MARK) for w in marked_words(text)] if text else []
                words.append(len(found))
                tokens.append(sum(map(trie.count, found)))
            yield pa.record_batch([batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                                  ["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(counted, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts for every row of the ``documents`` table with the 32k piece vocabulary."""
    return count_tokens(documents(spark, folder), piece_scores(read_model("piece_bpe_32k.model")))
