"""Document fingerprinting with spot signatures, using only built-in functions.

Stop words are frequent in prose and rare in menus and advertisements, so they serve as anchors. A
signature is an anchor plus the chain of content words after it, and a fingerprint is the set of a
text's signatures (Theobald et al., "SpotSigs", 2008).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyrictide.functions.evaluation import let
from lyrictide.llm.documents import (
    DOC_KEY,
    to_doc_id,
    add_doc_key,
    alphanumeric_words,
    restore_doc_columns,
    join_annotations,
)
from lyrictide.llm.set_join import find_earlier_matches
from lyrictide.sources.scratch import Scratch

# Articles, auxiliaries and other common stop words in English, German, French and Spanish.
COMMON_WORDS = (
    "a an the is are was were be been has have had do does did can will of and to in that it for "
    "der die das den dem des ein eine ist sind war hat und von zu mit "
    "le la les un une est sont et de du que "
    "el los las una es son y en del"
).split()


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Signature settings. A chain takes every ``spot_distance``-th content word after an anchor,
    up to ``chain_length`` words. Every word that isn't an anchor is a content word.
    """

    anchors: tuple[str, ...] = tuple(COMMON_WORDS)
    spot_distance: int = 1
    chain_length: int = 2

    def __post_init__(self):
        if not self.anchors or min(self.spot_distance, self.chain_length) < 1:
            raise ValueError(
                "Signatures need anchors, and a distance and length of 1 or more."
            )


def fingerprint_documents(
    docs: DataFrame,
    threshold: float = 0.8,
    rules: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Add each document's ``fingerprint`` and flag near-duplicates of earlier documents.

    ``duplicate_of`` is the id of an earlier document with similarity of at least ``threshold``, and
    ``duplicate_likeness`` is that similarity; both are null if there is none. Signature sets are
    partitioned by size and pruned by bounds on their Jaccard similarity, with no false negatives
    (see ``set_join``). The reported document is only one match, and not necessarily the earliest.
    ``duplicate_class`` covers all matches: it is the id of the earliest document in the connected
    component, which may be the document itself. It is only as unique as the ids are.

    Null, empty and wordless texts have an empty fingerprint and are never duplicates. Long texts
    are not truncated. Rows with the same id and text are one document and share its result. See
    ``documents`` for the order of equal and null ids, for other columns and for empty tables.
    """
    keyed_docs = add_doc_key(docs)
    with Scratch(docs.sparkSession) as scratch:
        signature_sets = scratch.store(
            keyed_docs.select(
                *DOC_KEY, compute_spot_signatures(F.col("text"), rules).alias("spots")
            )
        )
        matches = find_earlier_matches(
            signature_sets,
            DOC_KEY,
            F.col("spots"),
            threshold,
            scratch,
            with_classes=True,
        )
        keyed_docs = join_annotations(keyed_docs, matches)
    return restore_doc_columns(
        keyed_docs,
        docs,
        fingerprint=fingerprint(F.col("text"), rules),
        duplicate_of=to_doc_id(F.col("match.doc_no")),
        duplicate_likeness=F.col("similarity"),
        duplicate_class=to_doc_id(F.coalesce("first.doc_no", "doc_no")),
    )


def compute_spot_signatures(
    text: Column, rules: SpotSignatureConfig = SpotSignatureConfig()
) -> Column:
    """Return the distinct signatures of a text as sorted 64-bit hashes.

    Falls back to hashing individual words if no content word follows an anchor.
    """
    chain_span = rules.spot_distance * rules.chain_length

    def hash_chains(words: Column, content_words: Column) -> Column:
        anchor_positions = F.transform(
            words, lambda word, pos: F.when(word.isin(*rules.anchors), pos)
        )

        def hash_chain(pos: Column, anchors_before: Column) -> Column:
            offsets = range(rules.spot_distance - 1, chain_span, rules.spot_distance)
            chain_words = [
                F.get(content_words, pos - anchors_before + offset)
                for offset in offsets
            ]
            return F.when(
                chain_words[0].isNotNull(), F.xxhash64(words[pos], *chain_words)
            )

        return _drop_nulls(F.transform(_drop_nulls(anchor_positions), hash_chain))

    def build_signatures(words: Column) -> Column:
        content_words = F.filter(words, lambda word: ~word.isin(*rules.anchors))
        word_hashes = F.transform(words, lambda word: F.xxhash64(word))
        chain_hashes = let(content_words, lambda content: hash_chains(words, content))
        return let(
            chain_hashes,
            lambda hashes: F.when(F.size(hashes) > 0, hashes).otherwise(word_hashes),
        )

    return F.sort_array(
        F.array_distinct(let(alphanumeric_words(text), build_signatures))
    )


def fingerprint(
    text: Column, rules: SpotSignatureConfig = SpotSignatureConfig()
) -> Column:
    """Return a text's signatures as a space-separated string of hexadecimal hashes."""
    return F.array_join(
        F.transform(
            compute_spot_signatures(text, rules), lambda signature: F.hex(signature)
        ),
        " ",
    )


def jaccard_similarity(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below ``threshold``.

    The intersection is skipped when the set sizes alone rule out the threshold. Identical
    fingerprints, including empty ones, have similarity 1.
    """

    def pruned_jaccard(sets: Column) -> Column:
        sizes = F.size(sets[0]), F.size(sets[1])
        overlap = F.size(F.array_intersect(sets[0], sets[1]))
        jaccard = let(
            overlap, lambda n_shared: n_shared / (sizes[0] + sizes[1] - n_shared)
        )
        thresholded = let(
            jaccard, lambda value: F.when(value >= threshold, value).otherwise(0.0)
        )
        return F.when(F.least(*sizes) / F.greatest(*sizes) < threshold, 0.0).otherwise(
            thresholded
        )

    signature_sets = F.array(F.split(left, " "), F.split(right, " "))
    return F.when(left == right, 1.0).otherwise(let(signature_sets, pruned_jaccard))


def _drop_nulls(values: Column) -> Column:
    return F.filter(values, lambda value: value.isNotNull())
