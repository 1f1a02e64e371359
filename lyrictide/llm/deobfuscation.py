"""Restore obfuscated words: leetspeak, split words, and doubled or elongated letters.

Obfuscation is modelled as a noisy channel over the intended text. Each observed character has a few
candidate decodings with associated costs, forming a lattice. The Viterbi path minimises the sum of
those costs and the surprisal under a character language model, so ``1d10t`` is restored while
``2024`` and ``good`` are unchanged. Costs are negative log probabilities in nats.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyrictide.llm.batches import WordCache, distinct_rows, apply_batch_kernel
from lyrictide.llm.documents import text_or_empty

NGRAM_ORDER = 4
WORD_START = " " * (NGRAM_ORDER - 1)
# The fraction of the probability mass reserved by smoothing that one unseen letter receives.
UNSEEN_LETTER_PROBABILITY = 1e-3
# Occurrences of an n-gram with a doubled letter that are attributed to obfuscation: this count, or
# this fraction of the letter's count, whichever is greater.
DISGUISE_USES, DISGUISE_SHARE = 2, 1e-4

# The letters that each digit or symbol may represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "€": "e",
}
MASK, MASKED_LETTERS = "*", "aeiou"
# Non-whitespace separators that may be inserted into a word, including invisible characters.
FILLERS = ".-_*" + "".join(map(chr, (0xAD, 0x200B, 0x200C, 0x200D, 0x2060)))

LOOKALIKE_COST = 2.0
LITERAL_COST = 4.5
FILLER_COST = 3.0
SPACING_COST = 0.5
# Whitespace between longer fragments is usually intentional, as are doubled letters.
SPLIT_COST = 6.0
ELONGATION_COST = 0.5
DOUBLED_COST = 6.0
BEAM_THRESHOLD = 20.0

_LETTER = r"[^\W\d_]"
_LOOKALIKE_CHARS = re.escape("".join(LOOKALIKES))
_LETTER_OR_LOOKALIKE = rf"(?:{_LETTER}|[{_LOOKALIKE_CHARS}])"
_SEPARATOR = rf"[\s{re.escape(FILLERS)}]"
# One lattice step: a run of letters without consecutive repeats, a gap, or any other character.
LATTICE_STEP_PATTERN = re.compile(rf"((?:({_LETTER})(?<!\2\2))+)|({_SEPARATOR}+)|(.)")
FRAGMENT_EDGE_PATTERN = re.compile(rf"{_LETTER_OR_LOOKALIKE}{{0,{NGRAM_ORDER - 1}}}")
OBFUSCATION_PATTERN = re.compile(
    rf"[{_LOOKALIKE_CHARS}]{_SEPARATOR}*{_LETTER}|{_LETTER}(?:(?!!)[{_LOOKALIKE_CHARS}]|{_SEPARATOR}+{_LETTER_OR_LOOKALIKE})"
)
DOUBLED_LETTER_PATTERN = re.compile(rf"({_LETTER})\1")
ALL_DOUBLED_PATTERN = re.compile(rf"\b(?:({_LETTER})\1){{3,}}\b")

# Character classes used for tokenisation.
LETTER, SPACE, FILLER, OTHER, TEXT_END = range(5)
# The number of letters on each side of a gap used to decide whether it may split a word.
CONTEXT_LENGTH = NGRAM_ORDER - 1
SPACE_CODE_POINT = np.uint32(ord(" "))

# Character n-gram counts, and each context's total count and number of distinct continuations.
CharacterModel = tuple[dict[str, int], dict[str, tuple[int, int]]]


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a character n-gram model on the words of all texts.

    The model size is not capped but grows with the number of distinct n-grams, so rare languages
    keep their counts. The training texts may themselves be obfuscated, so n-grams with a doubled
    letter are discounted to keep rare ones from being learned as normal spelling.
    """
    words = docs.select(
        F.explode(F.split(F.lower(text_or_empty()), r"\P{L}+")).alias("word")
    )
    padded = F.concat(F.lit(WORD_START), "word", F.lit(" "))
    ngrams = F.regexp_extract_all(padded, F.lit(rf"(?=([\p{{L}} ]{{{NGRAM_ORDER}}}))"))
    suffixes = F.array(
        *[F.substring("gram", start + 1, NGRAM_ORDER) for start in range(NGRAM_ORDER)]
    )
    counts_df = (
        words.filter(F.col("word") != "")
        .groupBy("word")
        .count()
        .select(F.explode(ngrams).alias("gram"), "count")
        .groupBy("gram")
        .agg(F.sum("count").alias("uses"))
        .select(F.explode(suffixes).alias("gram"), "uses")
        .groupBy("gram")
        .agg(F.sum("uses").alias("uses"))
    )
    counts = Counter(dict(zip(*counts_df.toArrow().to_pydict().values())))
    counts -= Counter(
        {ngram: _estimate_obfuscated_count(ngram, counts) for ngram in counts}
    )
    totals, n_continuations = Counter(), Counter()
    for ngram, count in counts.items():
        totals[ngram[:-1]] += count
        n_continuations[ngram[:-1]] += 1
    return dict(counts), {
        context: (total, n_continuations[context]) for context, total in totals.items()
    }


def deobfuscate_texts(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Add a ``restored`` column with the lowercased, deobfuscated text (empty for null texts)."""
    deobfuscator = Deobfuscator(docs.sparkSession.sparkContext.broadcast(model))

    def restore_batch(texts: pa.Array) -> pa.Array:
        return pa.array(deobfuscator.restore_all(texts.to_pylist()), pa.string())

    return docs.withColumn(
        "restored", apply_batch_kernel(restore_batch, "string", text_or_empty())
    )


class TokenBatch:
    """A tokenised batch of texts, stored as ``starts`` and ``ends`` offsets into ``written``.

    A gap is whitespace plus any trailing fillers, or the end of a text. Gap n follows token n.
    """

    def __init__(self, texts: Sequence[str]):
        self.written = "\n".join([*texts, ""])
        self.codes = np.frombuffer(
            self.written.encode("utf-32-le", "surrogatepass"), np.uint32
        )
        classes = np.zeros(self.codes.max() + 1, np.uint8)
        for code in pa.array(self.codes).unique().to_pylist():
            classes[code] = _classify_character(chr(code))
        classes = classes[self.codes]
        classes[np.cumsum([len(text) + 1 for text in texts]) - 1] = TEXT_END
        doubled_positions = np.flatnonzero(
            (self.codes[:-1] == self.codes[1:]) & (classes[:-1] == LETTER)
        )

        non_letters = np.flatnonzero(classes != LETTER)
        classes = classes[non_letters]
        is_adjacent = np.diff(non_letters, prepend=-2) == 1
        run_starts = np.maximum.accumulate(
            np.arange(len(non_letters)) * ~(is_adjacent & (classes == FILLER))
        )
        is_blank = classes[run_starts] == SPACE
        in_gap = is_blank | (classes == TEXT_END)
        continues_gap = is_adjacent & is_blank & np.roll(is_blank, 1)
        gap_starts = np.flatnonzero(in_gap & ~continues_gap)
        gap_ends = np.flatnonzero(in_gap & ~np.roll(continues_gap, -1))[:-1]
        self.starts = np.append(0, non_letters[gap_ends] + 1)
        self.ends = non_letters[gap_starts]
        self.ends_text = classes[gap_starts] == TEXT_END

        # A plain token has only letters, none doubled, and an optional trailing full stop or comma.
        last_codes = self.codes[self.ends - 1] * (self.starts < self.ends)
        self.has_stop = last_codes == ord(".")
        self.has_comma = last_codes == ord(",")
        self.is_plain = gap_starts - np.append(0, gap_ends + 1) == (
            self.has_stop | self.has_comma
        )
        self.is_plain[np.searchsorted(self.ends, doubled_positions)] = False

    def plain_edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix and suffix of each plain token as space-padded code points."""
        ends = self.ends - (self.has_stop | self.has_comma)
        prefixes, suffixes = np.empty((2, len(ends), CONTEXT_LENGTH), np.uint32)
        for n in range(CONTEXT_LENGTH):
            in_token = self.starts + n < ends
            prefixes[:, n] = np.where(
                in_token,
                self.codes.take(self.starts + n, mode="clip"),
                SPACE_CODE_POINT,
            )
            suffixes[:, -1 - n] = np.where(
                in_token, self.codes.take(ends - 1 - n, mode="clip"), SPACE_CODE_POINT
            )
        suffixes[self.has_comma] = SPACE_CODE_POINT
        return prefixes, suffixes

    def spans(self, first_tokens: np.ndarray, last_tokens: np.ndarray) -> list[str]:
        """Return the source text for each inclusive range of token indices."""
        bounds = zip(
            self.starts[first_tokens].tolist(), self.ends[last_tokens].tolist()
        )
        return [self.written[start:end] for start, end in bounds]

    def rewritten(self, edits: list[tuple[int, int, str]]) -> list[str]:
        """Return the texts with each ``(first token, last token, replacement)`` edit applied."""
        texts = []
        pos = 0
        pending = sorted(edits, reverse=True)
        for end in np.flatnonzero(self.ends_text):
            parts = []
            while pending and pending[-1][0] <= end:
                first, last, replacement = pending.pop()
                parts += self.written[pos : self.starts[first]], replacement
                pos = self.ends[last]
            texts.append("".join([*parts, self.written[pos : self.ends[end]]]))
            pos = self.ends[end] + 1
        return texts


class Deobfuscator:
    """Decodes words that appear obfuscated, using a broadcast character model.

    Consecutive tokens that may be fragments of one word are decoded as one lattice, gaps included.
    """

    def __init__(self, model):
        self.model = model
        self.surprises = WordCache(self._surprise)
        self.tokens = WordCache(self._read_token)
        self.runs = WordCache(self.decode)

    def restore(self, text: str) -> str:
        """Return the most likely intended text, lowercased."""
        return self.restore_all([text])[0]

    def restore_all(self, texts: Sequence[str]) -> list[str]:
        """Restore a batch of texts, using vectorised checks for plain tokens and all gaps."""
        if not texts:
            return []
        tokens = TokenBatch([text.lower() for text in texts])
        (prefixes, suffixes), suspect_indices = tokens.plain_edges(), np.flatnonzero(
            ~tokens.is_plain
        )
        suspect_tokens = tokens.spans(suspect_indices, suspect_indices)
        decodings = list(map(self.tokens.__getitem__, suspect_tokens))
        affixes = "".join([letters for _, letters in decodings]).encode("utf-32-le")
        prefixes[suspect_indices], suffixes[suspect_indices] = (
            np.frombuffer(affixes, np.uint32)
            .reshape(-1, 2, CONTEXT_LENGTH)
            .swapaxes(0, 1)
        )

        joins_next = self._doubtful_gaps(
            suffixes, np.roll(prefixes, -1, axis=0), ~tokens.ends_text
        )
        joins_prev = np.roll(joins_next, 1)
        edits = [
            (i, i, decoded)
            for i, token, (decoded, _) in zip(
                suspect_indices.tolist(), suspect_tokens, decodings
            )
            if decoded != token and not (joins_next[i] or joins_prev[i])
        ]
        run_bounds = np.flatnonzero(joins_next > joins_prev), np.flatnonzero(
            joins_prev > joins_next
        )
        for first, last, run in zip(*run_bounds, tokens.spans(*run_bounds)):
            if (decoded := self.runs[run]) != run:
                edits.append((first, last, decoded))
        return tokens.rewritten(edits)

    def decode(self, text: str) -> str:
        """Return the lowest-cost decoding of ``text``, using Viterbi search with beam pruning."""
        paths, best_cost = {WORD_START: (0.0, None)}, 0.0
        for candidates in [*build_lattice(text), [(" ", 0.0)]]:
            beam_cutoff = best_cost + BEAM_THRESHOLD
            best_cost = math.inf
            next_paths = {}
            for context, (cost, backpointer) in paths.items():
                if cost > beam_cutoff:
                    continue
                for candidate, channel_cost in candidates:
                    next_context, surprisal = self.advance(context, candidate)
                    total_cost = cost + channel_cost + surprisal
                    if (
                        next_context not in next_paths
                        or total_cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = total_cost, (backpointer, candidate)
                        if total_cost < best_cost:
                            best_cost = total_cost
            paths = next_paths
        parts, backpointer = [], paths[WORD_START][1][0]
        while backpointer:
            backpointer, candidate = backpointer
            parts.append(candidate)
        return "".join(reversed(parts))

    def advance(self, context: str, candidate: str) -> tuple[str, float]:
        """Return the model context after consuming ``candidate``, and the candidate's surprisal."""
        if candidate.isalpha():
            surprisals, surprisal = self.surprises, 0.0
            for letter in candidate:
                ngram = context + letter
                context = ngram[1:]
                surprisal = surprisal + surprisals[ngram]
            return context, surprisal
        if not candidate or context == WORD_START:
            return context, 0.0
        return WORD_START, self.surprises[context + " "]

    def _read_token(self, token: str) -> tuple[str, str]:
        """Decode a token in isolation and return it with its padded prefix and suffix."""
        word = token.rstrip(".,")
        if DOUBLED_LETTER_PATTERN.search(word) or (
            not word.isalpha() and OBFUSCATION_PATTERN.search(word)
        ):
            # Trailing punctuation doesn't affect decoding, so reuse the bare word's cached result.
            punctuation = token[len(word) :]
            token = (
                self.tokens[word][0] + punctuation
                if punctuation
                else self._decode_word(word)
            )
        stripped = token.rstrip(FILLERS + "!")
        if token.isalpha():
            prefix = token[:CONTEXT_LENGTH]
            suffix = token[-CONTEXT_LENGTH:]
        else:
            prefix = FRAGMENT_EDGE_PATTERN.match(stripped)[0]
            suffix = (
                ""
                if "!" in token[len(stripped) :]
                else FRAGMENT_EDGE_PATTERN.match(stripped[::-1])[0][::-1]
            )
        return token, prefix.ljust(CONTEXT_LENGTH) + suffix.rjust(CONTEXT_LENGTH)

    def _decode_word(self, word: str) -> str:
        """Decode a word, caching by local context when one doubled letter is the only ambiguity."""
        if not word.isalpha():
            return self.decode(word)
        pos = DOUBLED_LETTER_PATTERN.search(word).end() - 1
        if DOUBLED_LETTER_PATTERN.search(word, pos):
            return self.decode(word)
        start = max(pos + 1 - NGRAM_ORDER, 0)
        end = pos + NGRAM_ORDER
        return word[:start] + self.runs[word[start:end]] + word[end:]

    def _doubtful_gaps(
        self, suffixes: np.ndarray, prefixes: np.ndarray, is_inner: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the ``is_inner`` gaps that may split a word, given their context.

        A gap qualifies if both sides are short, or if the model scores them better joined than
        separate. In the latter case a short side may be the middle of the word, so the gap on its
        other side qualifies too.
        """
        pairs, pair_indices = distinct_rows(np.hstack([suffixes, prefixes]))
        sides = np.strings.strip(pairs.view(f"U{CONTEXT_LENGTH}").T, " ")
        lengths = np.strings.str_len(sides)
        is_joinable = (
            (lengths > 0) & ~(np.strings.isdigit(sides) & (lengths > 1))
        ).all(axis=0)
        is_split_word = is_joinable & (
            self._joining_gains(pairs, lengths[1]) > SPLIT_COST
        )
        is_short_suffix, is_short_prefix = lengths < CONTEXT_LENGTH
        is_suspect = is_joinable & (
            (is_short_suffix & is_short_prefix) | ~np.strings.isalpha(sides).all(axis=0)
        )
        masks = (
            is_split_word | is_suspect,
            is_split_word & is_short_suffix,
            is_split_word & is_short_prefix,
        )
        is_candidate, extends_left, extends_right = (
            mask[pair_indices] & is_inner for mask in masks
        )
        return (
            is_candidate | np.roll(extends_left, -1) | np.roll(extends_right, 1)
        ) & is_inner

    def _joining_gains(
        self, pairs: np.ndarray, prefix_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the surprisal saved by removing each gap; the joined word may end or continue."""
        joined = np.pad(pairs, ((0, 0), (0, 1)), constant_values=SPACE_CODE_POINT)
        in_suffix = np.arange(joined.shape[1]) < CONTEXT_LENGTH
        left_only = np.where(in_suffix, joined, SPACE_CODE_POINT)
        right_only = np.where(in_suffix, SPACE_CODE_POINT, joined)

        def get_surprisals(letters: np.ndarray, start: int) -> np.ndarray:
            ngrams, ngram_indices = distinct_rows(
                letters[:, start : start + NGRAM_ORDER]
            )
            ngrams = ngrams.view(f"U{NGRAM_ORDER}").ravel().tolist()
            return np.fromiter(map(self.surprises.__getitem__, ngrams), float)[
                ngram_indices
            ]

        gains = get_surprisals(left_only, 0)
        for n in range(NGRAM_ORDER):
            delta = get_surprisals(right_only, n) - get_surprisals(joined, n)
            gains += np.where(
                n < prefix_lengths, delta, np.maximum(delta, 0) * (n == prefix_lengths)
            )
        return gains

    def _surprise(self, ngram: str) -> float:
        """Return an n-gram's surprisal using Witten-Bell interpolation, shortest context first."""
        (counts, contexts), probability = self.model.value, UNSEEN_LETTER_PROBABILITY
        for start in reversed(range(NGRAM_ORDER)):
            total, n_continuations = contexts.get(ngram[start:-1], (0, 1))
            count = counts.get(ngram[start:], 0)
            probability = (count + n_continuations * probability) / (
                total + n_continuations
            )
        return -math.log(probability)


def build_lattice(text: str) -> Iterator[list[tuple[str, float]]]:
    """Yield each step's candidate decodings and their costs; an empty candidate is a deletion."""
    padded, end = f"\n\n{text}\n\n", 0
    all_doubled_positions = {
        pos
        for word in ALL_DOUBLED_PATTERN.finditer(text)
        for pos in range(*word.span())
    }
    for letters, _, gap, character in LATTICE_STEP_PATTERN.findall(text):
        pos, end = end, end + len(letters or gap or character)
        if letters:
            yield [(letters, 0.0)]
            continue
        before_prev, prev_char, next_char, after_next = (
            padded[pos : pos + 2] + padded[end + 2 : end + 4]
        )
        is_exclamation = character == "!" and not next_char.isalnum()
        if character in LOOKALIKES and not is_exclamation:
            letters = [(letter, LOOKALIKE_COST) for letter in LOOKALIKES[character]]
            candidates = [(character, LITERAL_COST), *letters]
        else:
            candidates = [(gap or character, 0.0)]

        if gap and _may_be_letter(prev_char) and _may_be_letter(next_char):
            between_single_letters = not (
                _continues_word(before_prev) or _continues_word(after_next)
            )
            cost = SPLIT_COST if gap.strip(FILLERS) else FILLER_COST
            candidates.append(("", SPACING_COST if between_single_letters else cost))
            if MASK in gap:
                candidates += [(letter, FILLER_COST) for letter in MASKED_LETTERS]
        elif (
            character == prev_char and _may_be_letter(character) and not is_exclamation
        ):
            is_elongated = (
                character in (before_prev, next_char) or pos in all_doubled_positions
            )
            candidates.append(("", ELONGATION_COST if is_elongated else DOUBLED_COST))
        yield candidates


def _estimate_obfuscated_count(ngram: str, counts: dict[str, int]) -> int:
    match = DOUBLED_LETTER_PATTERN.search(ngram)
    return max(DISGUISE_USES, int(DISGUISE_SHARE * counts[match[1]])) if match else 0


def _classify_character(character: str) -> int:
    if character.isalpha():
        return LETTER
    return SPACE if character.isspace() else FILLER if character in FILLERS else OTHER


def _continues_word(character: str) -> bool:
    return character.isalnum() or character in "'’"


def _may_be_letter(character: str) -> bool:
    return character.isalpha() or character in LOOKALIKES
