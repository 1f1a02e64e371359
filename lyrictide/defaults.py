"""Default parameters for the service."""

from typing import NamedTuple


class BoundingBox(NamedTuple):
    """An area in degrees of longitude and latitude, with inclusive bounds."""

    west: float
    south: float
    east: float
    north: float


# Every message belongs to the general theme, and to each theme whose keyword it contains.
GENERAL_THEME = "all"
THEME_WORDS = ("food", "love", "shop", "sport")

# Suggestions are refreshed once per batch, with the top K words and tracks per theme.
BATCH_SECONDS = 240
TOP_K = 10

# Lower bound on the augmented TF of a term that is present, before IDF weighting.
TF_FLOOR = 0.4

# Scores are compared at this precision because floating-point sums depend on summation order.
SCORE_DECIMALS = 9

# Archive lines per block when computing background corpus statistics.
BLOCK_LINES = 10_000

# Number of terms in a catalog header built from raw texts.
HEADER_TERMS = 5_000

# Maximum number of tracks to load when scoring cost must be bounded.
MAX_TRACKS = 237_642

# Blend weight of a listener's profile, used unless they have set a valid weight.
PROFILE_WEIGHT = 0.3

# Term weights in recent-post profiles decay with this half-life and are dropped below the minimum.
HALF_LIFE_BATCHES = 5.0
MIN_DECAYED_WEIGHT = 0.1

# Fallback label for a track with no language or genre.
UNKNOWN_LABEL = "unknown"

# Broker topic for the live feed.
LIVE_TOPIC = "messages"

# The contiguous United States.
SERVICE_AREA = BoundingBox(west=-125.00, south=24.94, east=-66.93, north=49.59)

# Common English stop words, used when no list is supplied to an index build.
ENGLISH_STOP_WORDS = tuple("""
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself
    she her hers herself it its itself they them their theirs themselves what which who whom
    this that these those am is are was were be been being have has had having do does did doing
    a an the and but if or because as until while of at by for with about against between into
    through during before after above below to from up down in out on off over under again
    further then once here there when where why how all any both each few more most other some
    such no nor not only own same so than too very s t can will just don should now
    """.split())
