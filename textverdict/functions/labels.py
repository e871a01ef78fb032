"""Labels, repeatable splits and verdicts as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

#: The one label value that marks a fake article; everything else is genuine.
POSITIVE_LABEL = "FAKE"
#: Wire verdicts for predicted class 1 and class 0.
VERDICT_FAKE = "FAKE"
VERDICT_TRUE = "TRUE"

#: Salt of the repeatable split and the share of buckets (of 100) that train.
SPLIT_SALT = "42"
TRAIN_BUCKETS = 70


def label_index(label: Column | str = "label", positive: str = POSITIVE_LABEL) -> Column:
    """1.0 for exactly the positive label (case and white space matter), else 0.0, null included."""
    c = F.col(label) if isinstance(label, str) else label
    return F.when(c == F.lit(positive), F.lit(1.0)).otherwise(F.lit(0.0))


def split_bucket(key: Column | str = "id", salt: str = SPLIT_SALT) -> Column:
    """0-99: the first 8 hex digits of MD5('<salt>:<key>') as an integer, modulo 100.

    Depends only on the key, so the split is the same on every run, partitioning
    and cluster size.
    """
    c = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:"), c.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100).cast("int")


def split_name(bucket: Column, train_buckets: int = TRAIN_BUCKETS) -> Column:
    return F.when(bucket < train_buckets, F.lit("train")).otherwise(F.lit("test"))


def probability_of(probability: Column | str, cls: int) -> Column:
    """Element ``cls`` of an ML probability vector (0: genuine, 1: fake)."""
    c = F.col(probability) if isinstance(probability, str) else probability
    return vector_to_array(c)[cls]


def verdict(prediction: Column | str = "prediction") -> Column:
    """'FAKE' for predicted class 1, otherwise 'TRUE'."""
    c = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.when(c == 1.0, F.lit(VERDICT_FAKE)).otherwise(F.lit(VERDICT_TRUE))


def confidence(p_true: Column, p_fake: Column, prediction: Column) -> Column:
    """Probability of the predicted class, rounded half up to 3 places.

    Spark rounds the decimal form of the double, so 0.5005 gives 0.501.
    """
    chosen = F.when(prediction == 1.0, p_fake).otherwise(p_true)
    return F.round(chosen, 3)


def predicted_class(p_fake: Column, threshold: float = 0.5) -> Column:
    """1.0 when P(fake) is above the threshold, else 0.0; a tie predicts genuine."""
    return F.when(p_fake > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0))


def confidence_bucket(confidence_col: Column) -> Column:
    """Lower bound of the confidence's tenth: [0.5, 0.6) -> 0.5, ..., [0.9, 1.0] -> 0.9.

    Computed on the 3-place decimal, so a boundary value such as 0.6 never
    falls into the bucket below through binary rounding.
    """
    tenths = F.floor(confidence_col.cast("decimal(10,3)") * F.lit(10))
    return (F.least(tenths, F.lit(9)) / F.lit(10)).cast("double")
