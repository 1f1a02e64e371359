"""Match messages to themes, resolve requested themes and format page headings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lyrictide.defaults import GENERAL_THEME, THEME_WORDS


def all_themes(keywords: Sequence[str] = THEME_WORDS) -> list[str]:
    """Return the general theme followed by the theme keywords."""
    themes = [GENERAL_THEME, *keywords]
    if len(set(themes)) < len(themes) or not all(themes):
        raise ValueError(
            f"Theme words must be distinct, not empty and not {GENERAL_THEME!r}."
        )
    return themes


def match_themes(text: Column, keywords: Sequence[str] = THEME_WORDS) -> Column:
    """Return an array with one element per theme: its name if the raw text matches, else null."""
    general, *keywords = all_themes(keywords)
    return F.array(
        F.lit(general), *[F.when(text.contains(word), word) for word in keywords]
    )


def resolve_theme(form_value: Column, keywords: Sequence[str] = THEME_WORDS) -> Column:
    """Map a form value such as ``Food`` to its theme, falling back to the general theme."""
    choices = [F.when(form_value == _capitalise(word), word) for word in keywords]
    return F.coalesce(*choices, F.lit(GENERAL_THEME))


def theme_label(theme: Column, keywords: Sequence[str] = THEME_WORDS) -> Column:
    """Return the heading of a theme's page."""
    labels = [F.when(theme == word, f"Theme: {_capitalise(word)}") for word in keywords]
    return F.coalesce(*labels, F.lit("No Theme"))


def _capitalise(word: str) -> str:
    return word[:1].upper() + word[1:]
