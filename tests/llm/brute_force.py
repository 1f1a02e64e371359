"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def jaccard(a, b):
    return len(a & b) / len(a | b) if a or b else 1.0


def find_repeated_lines(rows, threshold):
    """Map each distinct (doc_id, text) pair to the indices of its near-duplicate lines."""
    seen, removed = [], {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        removed[doc_id, text] = []
        for line_no, line in enumerate((text or "").split("\n")):
            if tokens := set(words(line.lower())):
                if any(jaccard(tokens, other) >= threshold for other in seen):
                    removed[doc_id, text].append(line_no)
                seen.append(tokens)
    return removed


def shingles(text, size):
    tokens = words(ascii_lower(text))
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, 1))
        if tokens
    }


def find_connected_components(n_nodes, edges):
    """Return each node's connected component as a set of nodes."""
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        merged = components[a] | components[b]
        for node in merged:
            components[node] = merged
    return components


def find_near_duplicate_groups(texts, shingle_size, threshold):
    sets = [shingles(text, shingle_size) for text in texts]
    pairs = combinations(range(len(sets)), 2)
    edges = [
        (a, b) for a, b in pairs if sets[a] and jaccard(sets[a], sets[b]) >= threshold
    ]
    return find_connected_components(len(sets), edges)


def find_repeated_spans(texts, length):
    """For each byte string, yield the maximal spans covered by repeated ``length``-byte windows."""
    counts = Counter(
        t[pos : pos + length] for t in texts for pos in range(len(t) - length + 1)
    )
    for text in texts:
        covered = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if counts[text[pos : pos + length]] > 1:
                covered[pos : pos + length] = b"x" * length
        yield [run.span() for run in re.finditer(b"x+", covered)]


def find_maximal_repeats(texts, min_length):
    """Return each maximal repeat as its length and its set of (text index, start) occurrences."""
    occurrences = defaultdict(set)
    for idx, text in enumerate(texts):
        for start, end in combinations(range(len(text) + 1), 2):
            if end - start >= min_length:
                occurrences[text[start:end]].add((idx, start))

    def is_diverse(neighbours):
        return len(set(neighbours)) > 1 or b"" in neighbours

    return {
        (len(repeat), frozenset(positions))
        for repeat, positions in occurrences.items()
        if len(positions) > 1
        and is_diverse([texts[idx][:start][-1:] for idx, start in positions])
        and is_diverse(
            [texts[idx][start + len(repeat) :][:1] for idx, start in positions]
        )
    }


def compute_text_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        pos + i
        for pos, ngram in enumerate(trigrams)
        if counts[ngram] > 1
        for i in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(tokens) < 50 or 2 * len(repeated) > len(tokens),
    }


def count_greedy_tokens(word, pieces):
    """Count the greedy longest-match tokens in a word, or return 0 if it cannot be tokenized.

    ``word`` must include the word-start marker.
    """
    n_pieces = 0
    while word:
        longest = max(
            (end for end in range(len(word) + 1) if word[:end] in pieces), default=0
        )
        if not longest:
            return 0
        word, n_pieces = word[longest:], n_pieces + 1
    return n_pieces


def spot_signatures(text, anchors, spot_distance, chain_length):
    tokens = re.findall(r"(?:[^\W_]|[̀-ͯ])+", (text or "").lower())
    signatures = set()
    for pos, word in enumerate(tokens):
        if word in anchors:
            content_words = [
                token for token in tokens[pos + 1 :] if token not in anchors
            ]
            if chain := content_words[spot_distance - 1 :: spot_distance][
                :chain_length
            ]:
                signatures.add((word, *chain))
    return signatures or set(tokens)
