"""One-hot encoding of the weather class, with a vocabulary fitted on training rows only.

Classes are matched as exact strings and sorted by code point. A null or unseen class is encoded as all zeros.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helioframe.columns import CLASS_PREFIX, FOLD_KEY
from helioframe.functions.numeric import one_hot
from helioframe.operators import segments

# Weather classes that are too rare to model individually.
RARE_CLASSES = (
    "drizzle",
    "fog",
    "haze",
    "heavy intensity rain",
    "light intensity drizzle",
    "light intensity shower rain",
    "mist",
    "proximity squalls",
    "shower rain",
    "smoke",
    "thunderstorm",
    "thunderstorm with rain",
)
OTHER_CLASS = "other"


def add_weather_class(
    df: DataFrame, rare_classes: Sequence[str] = RARE_CLASSES
) -> DataFrame:
    """Add `weather_class`: `weather_description` with the `rare` classes replaced by `other`."""
    description = F.col("weather_description")
    return df.withColumn(
        "weather_class",
        F.when(description.isin(*rare_classes), OTHER_CLASS).otherwise(description),
    )


def fit_vocabulary(folds_df: DataFrame, keys: Sequence[str] = FOLD_KEY) -> DataFrame:
    """Return the distinct training values of `weather_class` per `keys`, each with its `class_no` and `column_name`."""
    classes = (
        folds_df.filter("split = 'train' AND weather_class IS NOT NULL")
        .select(*keys, "weather_class")
        .distinct()
    )
    class_no = (
        F.row_number().over(Window.partitionBy(*keys).orderBy("weather_class")) - 1
    )
    return classes.withColumns(
        {
            "class_no": class_no,
            "column_name": F.concat(F.lit(CLASS_PREFIX), "weather_class"),
        }
    )


def index_classes(
    df: DataFrame, vocabulary: DataFrame, keys: Sequence[str] = FOLD_KEY
) -> DataFrame:
    """Add `n_classes`, the size of the row's vocabulary, and `class_no`, its class index (null if not found).

    Uses an equi-join on the class, so a site's class labels are never collected or scanned, whatever their
    cardinality. If the vocabulary has the `segments.EXTENT` columns, each segment of a site is joined separately.
    """
    extent = [name for name in segments.EXTENT if name in vocabulary.columns]
    vocab_sizes = vocabulary.groupBy(*keys, *extent).agg(
        F.expr("max(class_no) + 1 AS n_classes")
    )
    lookup = vocabulary.select(*keys, *extent, "weather_class", "class_no")
    join_keys = [*keys, "weather_class"]
    if extent and "segment" in df.columns:
        lookup = segments.replicate_per_segment(lookup)
        join_keys = [*join_keys, "segment"]
    return segments.join_summary(df, vocab_sizes, keys).join(
        lookup.drop(*extent), join_keys, "left"
    )


def index_classes_by_fold(indexed: DataFrame, train_ends: Sequence[str]) -> DataFrame:
    """Fit and apply the vocabularies of all folds at once, before the hourly rows are replicated per fold.

    Adds `n_classes` and `class_no` as arrays with one entry per fold, for `select_fold_indices` to select from later.
    Each fold trains on a prefix of the series, up to its entry in `train_ends`, so a class is in its vocabulary
    if and only if the class first occurs before that position.

    Rows stay partitioned by segment. Each segment is joined to a sorted array of the indices of its own classes,
    and each row looks up the entry at its class's rank.
    """
    window_prefix = "PARTITION BY site_id ORDER BY weather_class RANGE BETWEEN UNBOUNDED PRECEDING AND"
    in_vocab = [
        f"weather_class IS NOT NULL AND first_pos < {end}" for end in train_ends
    ]
    counts = [
        f"int(count_if({is_known} AND pos = first_pos) OVER ({window_prefix} {{}}))"
        for is_known in in_vocab
    ]
    sizes = (count.format("UNBOUNDED FOLLOWING") for count in counts)
    indices = (
        f"if({is_known}, {count.format('CURRENT ROW')} - 1, NULL)"
        for is_known, count in zip(in_vocab, counts)
    )
    lookup = (
        indexed.groupBy("site_id", "segment", "n_hours", "weather_class")
        .agg(F.min("pos").alias("pos"))
        .repartition("site_id")
        .selectExpr(
            "*", "min(pos) OVER (PARTITION BY site_id, weather_class) AS first_pos"
        )
        .selectExpr(
            "*",
            f"array({', '.join(sizes)}) AS n_classes",
            f"array({', '.join(indices)}) AS class_no",
        )
        .groupBy("site_id", "segment", "n_classes")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(weather_class, class_no))).class_no AS by_rank"
            )
        )
    )
    rank = "dense_rank() OVER (PARTITION BY site_id, segment ORDER BY weather_class) - 1 AS class_rank"
    joined = indexed.selectExpr("*", rank).join(
        lookup.hint("merge"), ["site_id", "segment"]
    )
    return joined.withColumn("class_no", F.get("by_rank", "class_rank")).drop(
        "by_rank", "class_rank"
    )


def select_fold_indices(folds_df: DataFrame) -> DataFrame:
    """Select the entries for each row's `fold` from the arrays added by `index_classes_by_fold`."""
    return folds_df.withColumns(
        {name: F.get(name, "fold") for name in ("n_classes", "class_no")}
    )


def one_hot_encode_classes(indexed: DataFrame) -> DataFrame:
    """Add `class_flags`, a one-hot vector built from the columns added by `index_classes`."""
    return indexed.withColumn("class_flags", one_hot("class_no", "n_classes"))


def apply_vocabulary(
    df: DataFrame, vocabulary: DataFrame, keys: Sequence[str] = FOLD_KEY
) -> DataFrame:
    """Add `class_flags`, the one-hot encoding of each row's class, using a newly fitted or saved vocabulary."""
    return one_hot_encode_classes(index_classes(df, vocabulary, keys)).drop(
        "n_classes", "class_no"
    )
