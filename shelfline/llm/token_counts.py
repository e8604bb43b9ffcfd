"""Count WordPiece tokens in a single pass over the characters, without building the tokens.

See Song et al., "Fast WordPiece Tokenization" (2021). The vocabulary is a trie with two roots, one
for word-initial pieces and one for continuation pieces. When the next character has no matching
edge, greedy matching would emit some pieces and rematch the rest. Both outcomes depend only on the
node, so they are precomputed: the failure pop count, and the failure link where matching resumes.
"""

import os
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from shelfline.llm.memo import Memo
from shelfline.llm.tasks import limit_arrow_batches, share, sanitise_text

CONTINUATION_PREFIX = "##"
DEFAULT_VOCABULARY = "piece_bpe_32k.model"

# WordPiece tokenizers treat all ASCII symbols as punctuation, and each punctuation mark as a word.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = regex.compile(rf"[{_PUNCTUATION}]|[^\s{_PUNCTUATION}]+")
_WORD_START_MARKER = "▁"
_OPENING, _CONTINUING, _DEAD_END = 0, 1, -1


def read_vocabulary(path: str | Path | None = None) -> list[str]:
    """Read word pieces from a text file with one per line, or from a SentencePiece ``.model``.

    SentencePiece marks word-initial pieces rather than continuations; its single characters can
    serve as both. Defaults to ``DEFAULT_VOCABULARY`` in the ``TOKENIZER_DIR`` directory.
    """
    path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    if path.suffix != ".model":
        return path.read_text(encoding="utf-8").split()
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    pieces = set()
    for piece_id in range(model.get_piece_size()):
        piece = model.id_to_piece(piece_id)
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        if piece.startswith(_WORD_START_MARKER) or len(piece) == 1:
            pieces.add(piece.lstrip(_WORD_START_MARKER))
        if not piece.startswith(_WORD_START_MARKER):
            pieces.add(CONTINUATION_PREFIX + piece)
    return sorted(pieces - {""})


class LongestMatchAutomaton:
    """Counts the pieces that greedy longest-match-first tokenization would produce."""

    def __init__(self, vocabulary: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self._failure = [_DEAD_END] * len(self._edges)
        self._popped = [0] * len(self._edges)
        self._link_failures(terminal_nodes)

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _CONTINUING if is_continuation else _OPENING
        for character in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            if character not in self._edges[node]:
                self._edges[node][character] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][character]
        return node

    def _link_failures(self, terminal_nodes: set[int]) -> None:
        """Compute failure links breadth-first, since each one points to a shallower node."""
        queue = deque([_OPENING, _CONTINUING])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _CONTINUING, 1
                else:
                    self._failure[node], n_popped = self._step(
                        self._failure[parent], character
                    )
                    self._popped[node] = self._popped[parent] + n_popped

    def _step(self, node: int, character: str) -> tuple[int, int]:
        """Consume one character and return the next node and the number of pieces emitted."""
        n_popped = 0
        while node != _DEAD_END:
            if character in self._edges[node]:
                return self._edges[node][character], n_popped
            n_popped += self._popped[node]
            node = self._failure[node]
        return _DEAD_END, n_popped

    def count_word(self, word: str) -> int:
        """Count a word's pieces. A word that cannot be tokenized counts as one unknown token."""
        node, count = _OPENING, 0
        for character in word:
            node, n_popped = self._step(node, character)
            count += n_popped
        while node not in (_CONTINUING, _DEAD_END):
            count += self._popped[node]
            node = self._failure[node]
        return count if node == _CONTINUING else 1

    def count(self, text: str) -> int:
        return sum(map(self.count_word, _WORD_PATTERN.findall(text)))


def word_piece_count(
    spark: SparkSession, text: Column | str, vocabulary: Iterable[str]
) -> Column:
    """Return a text's WordPiece token count as a long; ``##`` marks continuation pieces.

    Words are split on whitespace and punctuation, keep their case, and may be of any length. A null
    or blank text has 0 tokens. Each row is processed independently, regardless of other columns.
    """
    limit_arrow_batches(spark)
    automaton = LongestMatchAutomaton(vocabulary)
    broadcast_cache = share(
        spark, Memo(lambda segment: automaton.count(segment.decode()))
    )

    @arrow_udf("long")
    def count_word_pieces(texts: pa.Array) -> pa.Array:
        get_count = broadcast_cache.value.__getitem__
        return pa.array(
            (sum(map(get_count, text.split())) for text in texts.to_pylist()),
            pa.int64(),
        )

    return count_word_pieces(sanitise_text(text).cast("binary"))
