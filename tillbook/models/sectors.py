"""Naive Bayes text classification that assigns a trade sector to labels without a usable code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    col,
    count,
    explode,
    length,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    struct,
    substring,
    upper,
    when,
)

from tillbook.functions.text import folded
from tillbook.operators.joins import salted_join
from tillbook.schema import CODE, LABEL
from tillbook.storage import checkpoint_to_storage

SECTOR_CODE_LENGTH = 3
TRAIN, TEST, UNCODED = "train", "test", "uncoded"

# Pseudo-count that smooths each word's sector distribution towards the sector priors.
_SMOOTHING = 1.0


def get_known_sectors(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each distinct label with the lowest sector code that prefixes any of its codes, or null."""
    sectors = categories.where(length(CODE) == SECTOR_CODE_LENGTH).select(
        col(CODE).alias("code_start"), col(CODE).alias("sector")
    )
    code_prefixes = sales.select(
        LABEL, substring(CODE, 1, SECTOR_CODE_LENGTH).alias("code_start")
    ).distinct()
    matched = salted_join(code_prefixes, sectors, ["code_start"], [LABEL], "left")
    return matched.groupBy(LABEL).agg(F.min("sector").alias("known_sector"))


def predict_sectors(
    sales: DataFrame, categories: DataFrame, test_one_in: int = 5
) -> DataFrame:
    """Assign a ``predicted_sector`` to every label using only its text, ignoring case.

    The model is trained on labels with a known sector, excluding a 'test' ``subset``. Splitting by label
    length keeps case variants in the same subset. The model is a DataFrame of word-sector weights that is
    never collected, so the vocabulary size is unlimited. Labels with no known words get the most common sector.
    """
    is_test = length(LABEL) % test_one_in == 0
    subset = (
        when(col("known_sector").isNull(), UNCODED).when(is_test, TEST).otherwise(TRAIN)
    )
    labels = checkpoint_to_storage(
        get_known_sectors(sales, categories).withColumn("subset", subset)
    )
    # Every label also gets an empty token, which adds each sector's prior to its score.
    tokens = regexp_extract_all(folded(upper(lower(LABEL))), lit(r"\p{L}+"), 0)
    words = labels.withColumn("word", explode(array_union(tokens, array(lit("")))))

    is_train = col("subset") == TRAIN
    sector = col("known_sector").alias("sector")
    train_count = labels.where(is_train).agg(count("*")).scalar()
    prior = (col("count") / train_count).alias("prior")
    priors = labels.where(is_train).groupBy(sector).count().select("sector", prior)
    counts = words.where(is_train).groupBy("word", sector).count()
    word_weight = log1p(col("count") / (_SMOOTHING * col("prior")))
    weights = salted_join(counts, priors, ["sector"], spread_by=["word"]).select(
        "word",
        "sector",
        # Decimal sums are order-independent, so the same words always give the same prediction.
        when(col("word") == "", log("prior"))
        .otherwise(word_weight)
        .cast("decimal(8,5)")
        .alias("weight"),
    )
    predictions = (
        salted_join(words, weights, ["word"], spread_by=[LABEL])
        .groupBy(LABEL, "sector")
        .agg(F.sum("weight").alias("score"))
        .groupBy(LABEL)
        .agg(F.max(struct("score", "sector"))["sector"].alias("predicted_sector"))
    )
    return labels.join(predictions, LABEL, "left")


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the label count and prediction accuracy for the train and test subsets."""
    is_correct = col("predicted_sector").eqNullSafe(col("known_sector"))
    return (
        predictions.where(col("subset") != UNCODED)
        .groupBy("subset")
        .agg(count("*").alias("labels"), avg(is_correct.cast("int")).alias("accuracy"))
    )
