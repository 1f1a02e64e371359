"""Language and genre subgroups of the index, and classifiers that impute missing labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyrictide.defaults import UNKNOWN_LABEL
from lyrictide.operators.ranking import latest_per_key
from lyrictide.operators.scoring import assign_nearest_centres
from lyrictide.operators.vectors import compute_mean_vectors

SUBGROUP_KEYS = ["lang", "genre"]

# Labelled tracks whose id ends in one of these are held out to measure a model's accuracy.
TEST_ID_ENDINGS = ("0", "1", "2")


def with_subgroups(tracks: DataFrame, tags: DataFrame) -> DataFrame:
    """Add ``lang`` and ``genre`` from each track's latest tag, defaulting to ``unknown``."""
    latest_tags = latest_per_key(tags, ["track_id"], "tag_id").select(
        "track_id", *SUBGROUP_KEYS
    )
    return tracks.join(latest_tags, "track_id", "left").fillna(
        UNKNOWN_LABEL, SUBGROUP_KEYS
    )


def subgroup_partition_name(lang: Column, genre: Column) -> Column:
    """Return a subgroup's partition directory name. Labels are free text, so they are hashed."""
    return F.md5(F.concat_ws(":", F.length(lang), lang, genre))


def with_split(tracks: DataFrame, label: str) -> DataFrame:
    """Add the ``split`` of each track: ``unlabelled``, ``test`` or ``train``."""
    is_test = F.substring("track_id", -1, 1).isin(*TEST_ID_ENDINGS)
    split = F.when(F.col(label) == UNKNOWN_LABEL, "unlabelled").when(is_test, "test")
    return tracks.withColumn("split", split.otherwise("train"))


def train_classifier(tracks: DataFrame, label: str) -> DataFrame:
    """Compute each label's training centroid in one pass. Averaging dampens label noise."""
    train_df = tracks.filter(F.col("split") == "train").withColumn(
        "predicted", F.col(label)
    )
    return compute_mean_vectors(train_df, ["predicted"])


def classify(tracks: DataFrame, model: DataFrame) -> DataFrame:
    """Add the nearest centroid's label as ``predicted``, or null if the model is empty."""
    if model.isEmpty():
        return tracks.withColumn("predicted", F.lit(None).cast("string"))
    return assign_nearest_centres(model, "predicted", tracks).drop("score")


def compute_test_accuracy(predictions: DataFrame, label: str) -> DataFrame:
    """Return one row with the test split's size, correct prediction count and accuracy."""
    n_test = F.count("*")
    n_correct = F.count_if(F.col("predicted") == F.col(label))
    return predictions.filter(F.col("split") == "test").agg(
        n_test.alias("n_test"),
        n_correct.alias("n_right"),
        F.try_divide(n_correct, n_test).alias("accuracy"),
    )
