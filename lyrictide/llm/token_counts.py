"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

The vocabulary is stored as a trie. A node's failure link points to where matching resumes after the
longest matching pieces are popped from the node's string, and the node stores the number of pops
(Song et al., "Fast WordPiece Tokenization", 2021). Each character is read only once.
"""

from collections import deque
from collections.abc import Iterable

import sentencepiece
from pyspark.sql import DataFrame

from lyrictide.llm.batches import WordCache, apply_row_function
from lyrictide.llm.documents import text_or_empty

# Prefix for word-initial pieces. It never occurs inside a word.
WORD_START = " "
ROOT, NO_LINK = 0, -1

# Per trie node: children by character, failure link and failure pop count.
Automaton = tuple[list[dict[str, int]], list[int], list[int]]


def count_tokens(docs: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` to each document, without a shuffle.

    Text is split on Unicode whitespace, and words are tokenized into ``pieces`` by left-to-right
    longest match. A word that cannot be tokenized counts as one unknown token. Null and empty texts
    get zero counts, and there is no limit on word or text length. Rows are processed independently,
    so duplicates and null ids are allowed. Existing columns with the output names are overwritten,
    and empty input produces empty output.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(build_automaton(pieces))
    piece_count_cache = WordCache(lambda word: count_pieces(automaton.value, word))

    def count_text(text: str) -> tuple[int, int, int]:
        piece_counts = list(map(piece_count_cache.__getitem__, text.split()))
        n_unknown = piece_counts.count(0)
        return len(piece_counts), sum(piece_counts) + n_unknown, n_unknown

    counts = apply_row_function(
        count_text, "n_words bigint, n_tokens bigint, n_unknown bigint", text_or_empty()
    )
    return docs.withColumns(
        {name: counts[name] for name in ("n_words", "n_tokens", "n_unknown")}
    )


def sentencepiece_vocabulary(model_file: str) -> list[str]:
    """Return the pieces of a SentencePiece model, excluding control, unknown and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [
        model.id_to_piece(piece_id).replace("\N{LOWER ONE EIGHTH BLOCK}", WORD_START)
        for piece_id in range(model.get_piece_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]


def wordpiece_vocabulary(
    entries: Iterable[str], subword_prefix: str = "##"
) -> list[str]:
    """Convert WordPiece entries from continuation prefixes to the ``WORD_START`` convention."""
    return [
        (
            entry.removeprefix(subword_prefix)
            if entry.startswith(subword_prefix)
            else WORD_START + entry
        )
        for entry in entries
    ]


def build_automaton(pieces: Iterable[str]) -> Automaton:
    """Build a trie of ``pieces``, then compute its failure links and pop counts breadth-first."""
    children, terminal_nodes = [{}], set()
    for piece in pieces:
        node = ROOT
        for character in piece:
            node = children[node].setdefault(character, len(children))
            if node == len(children):
                children.append({})
        terminal_nodes.add(node)

    failure_links = [NO_LINK] * len(children)
    pop_counts = [0] * len(children)
    queue = deque([ROOT])
    while queue:
        parent = queue.popleft()
        for character, node in children[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                failure_links[node], pop_counts[node] = ROOT, 1
                continue
            fallback = failure_links[parent]
            n_popped = pop_counts[parent]
            while fallback != NO_LINK and character not in children[fallback]:
                fallback, n_popped = (
                    failure_links[fallback],
                    n_popped + pop_counts[fallback],
                )
            if fallback != NO_LINK:
                failure_links[node], pop_counts[node] = (
                    children[fallback][character],
                    n_popped,
                )
    return children, failure_links, pop_counts


def count_pieces(automaton: Automaton, word: str) -> int:
    """Return the number of pieces in ``word``, or 0 if longest-match tokenization fails."""
    children, failure_links, pop_counts = automaton
    node, n_pieces = ROOT, 0
    for character in WORD_START + word:
        while (child := children[node].get(character)) is None:
            n_pieces += pop_counts[node]
            node = failure_links[node]
            if node == NO_LINK:
                return 0
        node = child
    while node > ROOT:
        n_pieces += pop_counts[node]
        node = failure_links[node]
    return n_pieces if node == ROOT else 0
