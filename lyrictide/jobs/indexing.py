"""Jobs that build, update and validate the index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyrictide.defaults import HEADER_TERMS
from lyrictide.functions.lines import TRACK_PREFIX
from lyrictide.operators import catalog, prose
from lyrictide.operators.index import Index, classify_merge_outcomes, build_index_rows
from lyrictide.operators.vectors import pack_vectors, compute_document_frequencies
from lyrictide.operators.vocabulary import (
    Vocabulary,
    build_catalog_header,
    prune_header,
    parse_idf_lines,
    with_idf,
)
from lyrictide.runtime import checkpointed
from lyrictide.sources.index_inputs import IndexInputs
from lyrictide.sources.stores import IndexStore, quarantine_table, text_table


def build_index(inputs: IndexInputs, index_folder: str) -> Index:
    """Write a new index version and return it reloaded from storage. Malformed lines are skipped.

    If ``inputs`` has no exclusion list or IDF values, they are derived from the catalog and written
    alongside the index in their input file formats.
    """
    store = IndexStore(inputs.catalog.sparkSession, index_folder)
    header = build_catalog_header(inputs.catalog, inputs.display, inputs.stopwords)
    metadata = catalog.track_metadata(inputs.metadata)
    if inputs.exclusions is None or inputs.idf is None:
        vocabulary = Vocabulary.of(checkpointed(header))
        return _build_with_derived_inputs(
            inputs, vocabulary, checkpointed(metadata), store
        )

    def build_track_vectors(vocabulary: Vocabulary) -> DataFrame:
        tracks = catalog.get_latest_tracks(inputs.catalog, vocabulary)
        return build_index_rows(
            catalog.drop_excluded(tracks, inputs.exclusions), vocabulary, metadata
        )

    return store.save(
        with_idf(header, parse_idf_lines(inputs.idf)), build_track_vectors
    )


def _build_with_derived_inputs(
    inputs: IndexInputs, vocabulary: Vocabulary, metadata: DataFrame, store: IndexStore
) -> Index:
    tracks = checkpointed(catalog.get_latest_tracks(inputs.catalog, vocabulary))
    if inputs.exclusions is None:
        excluded_tracks = _store_exclusions(tracks, vocabulary, metadata, store)
        tracks = tracks.join(excluded_tracks, "track_id", "left_anti")
    else:
        tracks = catalog.drop_excluded(tracks, inputs.exclusions)

    if inputs.idf is None:
        idf = compute_document_frequencies(
            catalog.track_term_counts(tracks, vocabulary), "track_id"
        )
    else:
        idf = parse_idf_lines(inputs.idf)
    header = with_idf(vocabulary.header, idf)
    index = store.save(
        header, lambda idf_vocab: build_index_rows(tracks, idf_vocab, metadata)
    )

    if inputs.idf is None:
        # Line position identifies the term, so write a single file, bounded by the vocabulary size.
        sorted_terms = index.vocabulary.terms.coalesce(1).sortWithinPartitions(
            "term_id"
        )
        store.derived_idf.write(
            sorted_terms.select(F.col("idf").cast("string").alias("value"))
        )
    return index


def derive_exclusions(inputs: IndexInputs, index_folder: str) -> DataFrame:
    """Write the ids of tracks that cannot be indexed, one per line; return them with reasons."""
    header = build_catalog_header(inputs.catalog, inputs.display, inputs.stopwords)
    vocabulary = Vocabulary.of(checkpointed(header))
    return _store_exclusions(
        checkpointed(catalog.get_latest_tracks(inputs.catalog, vocabulary)),
        vocabulary,
        catalog.track_metadata(inputs.metadata),
        IndexStore(header.sparkSession, index_folder),
    )


def _store_exclusions(
    tracks: DataFrame, vocabulary: Vocabulary, metadata: DataFrame, store: IndexStore
) -> DataFrame:
    excluded_tracks = checkpointed(
        catalog.find_unusable_tracks(tracks, vocabulary, metadata)
    )
    store.derived_exclusions.write(
        excluded_tracks.select(F.col("track_id").alias("value"))
    )
    return excluded_tracks


def upsert_index(
    catalog_lines: DataFrame,
    metadata_lines: DataFrame,
    exclusion_lines: DataFrame | None,
    index_folder: str,
) -> DataFrame:
    """Upsert new catalog lines into the stored index, and return the ``outcome`` for each track.

    Only the new lines are parsed and weighted; the stored vocabulary and IDF values are unchanged.
    """
    store = IndexStore(catalog_lines.sparkSession, index_folder)
    existing_index = store.load()
    updates = checkpointed(
        catalog.get_latest_tracks(catalog_lines, existing_index.vocabulary)
    )
    changed_ids = updates.select("track_id")
    if exclusion_lines is not None:
        updates = catalog.drop_excluded(updates, exclusion_lines)
    new_rows = build_index_rows(
        updates, existing_index.vocabulary, catalog.track_metadata(metadata_lines)
    )
    return classify_merge_outcomes(
        existing_index.tracks, store.upsert(changed_ids, new_rows), changed_ids
    )


def quarantine_lines(
    catalog_lines: DataFrame,
    display_lines: DataFrame,
    metadata_lines: DataFrame,
    folder: str,
) -> DataFrame:
    """Write malformed index input lines to the quarantine table and return the stored rows."""
    rejected = catalog.find_rejected_lines(catalog_lines, display_lines, metadata_lines)
    return quarantine_table(rejected.sparkSession, folder).write(rejected)


def export_catalog(
    documents: DataFrame, folder: str, n_terms: int = HEADER_TERMS
) -> tuple[str, str]:
    """Export raw texts as catalog and display-word files, and return the two output paths."""
    bags_of_words = prose.build_bags_of_words(documents, n_terms)

    def write_lines(name: str, lines: DataFrame) -> str:
        table = text_table(documents.sparkSession, f"{folder}/{name}")
        table.write(lines)
        return table.path(table.newest_version())

    return write_lines(
        "catalog", prose.format_catalog_lines(bags_of_words)
    ), write_lines("display", prose.format_display_lines(bags_of_words))


def build_index_from_texts(
    documents: DataFrame,
    stopword_lines: DataFrame,
    index_folder: str,
    n_terms: int = HEADER_TERMS,
) -> Index:
    """Write an index with vocabulary and IDF from raw texts, and return it reloaded from storage.

    Each document gets the track id ``T<doc_id>``, as in ``export_catalog``, and no artist or title.
    """
    bags_of_words = prose.build_bags_of_words(documents, n_terms)
    term_counts = checkpointed(bags_of_words.counts)
    vocabulary = Vocabulary.of(
        checkpointed(prune_header(bags_of_words.header, stopword_lines))
    )

    def join_counts_to_vocab(vocab: Vocabulary, *columns: str) -> DataFrame:
        return term_counts.join(
            vocab.lookup("source_term_id", "term_id", *columns), "source_term_id"
        )

    def build_track_vectors(idf_vocab: Vocabulary) -> DataFrame:
        null_string = F.lit(None).cast("string")
        track_id = F.concat(F.lit(TRACK_PREFIX), F.col("doc_id").cast("string"))
        vectors = pack_vectors(
            join_counts_to_vocab(idf_vocab, "idf"), ["doc_id"], "idf"
        )
        return vectors.withColumns(
            {"track_id": track_id, "artist": null_string, "title": null_string}
        )

    header = with_idf(
        vocabulary.header,
        compute_document_frequencies(join_counts_to_vocab(vocabulary), "doc_id"),
    )
    return IndexStore(documents.sparkSession, index_folder).save(
        header, build_track_vectors
    )
