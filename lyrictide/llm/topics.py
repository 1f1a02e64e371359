"""A coarse topic for corpora that come without one, by keywords and in built-in functions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lyrictide.functions.evaluation import let
from lyrictide.llm.documents import alphanumeric_words

DEFAULT_TOPIC = "general"

# Lower-case English words that point to each topic.
KEYWORDS = {
    "legal": "license licensed copyright rights court law contract liability statute",
    "technology": "software server password token key secret api code database http https",
    "science": "theorem experiment hypothesis molecule physics equation species research",
    "health": "patient disease treatment symptoms doctor clinical therapy vaccine",
    "business": "market revenue investor shares profit customer invoice price",
    "culture": "music song album film novel poem artist theatre",
    "sport": "football league tournament coach championship goal season athlete",
}


def classify_topic(text: Column, keywords: Mapping[str, str] = KEYWORDS) -> Column:
    """Return the topic of which a text has the most distinct keywords.

    A tie goes to the topic that is listed first, and a text without keywords is ``GENERAL``.
    """

    def best(found: Column) -> Column:
        hits = [
            F.size(F.array_intersect(found, _to_word_array(words)))
            for words in keywords.values()
        ]
        winner = F.array_position(F.array(*hits), F.array_max(F.array(*hits))).cast(
            "int"
        )
        topic = F.element_at(F.lit(list(keywords)), winner)
        return F.when(F.size(found) > 0, topic).otherwise(DEFAULT_TOPIC)

    return let(
        F.array_intersect(
            alphanumeric_words(text), _to_word_array(" ".join(keywords.values()))
        ),
        best,
    )


def _to_word_array(words: str) -> Column:
    return F.split(F.lit(words), " ")
