"""Log level classification from message text, using naive Bayes over hashed word features.

Numbers are masked first. This leaves few distinct messages, so the model is fitted on weighted patterns
rather than individual lines.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.text import split_on_blanks, mask_numbers
from tallyweir.operators.logs import filter_level, parse_log_lines
from tallyweir.operators.records import count_records
from tallyweir.workspace import materialize

LEVELS = ["DEBUG", "INFO", "WARN", "ERROR"]
NUM_HASH_FEATURES = 2**16


def labelled_lines(records: DataFrame) -> DataFrame:
    """Return the valid log lines whose level is in ``LEVELS``. Duplicate rows are preserved."""
    return parse_log_lines(filter_level(records, *LEVELS))


def train_level_classifier(lines: DataFrame) -> PipelineModel:
    """Fit a model on the output of :func:`labelled_lines`. It can be saved and loaded like any Spark pipeline."""
    masked = lines.withColumn("pattern", mask_numbers("message"))
    examples = count_records(masked, ["log_level", "pattern"], "weight").select(
        (F.array_position(F.lit(LEVELS), F.col("log_level")) - 1).alias("label"),
        split_on_blanks("pattern").alias("words"),
        "weight",
    )
    # One empty example per level keeps every class in the model, even if it is missing from the training data.
    priors = lines.sparkSession.range(len(LEVELS), numPartitions=1).select(
        F.col("id").alias("label"),
        F.array().cast("array<string>").alias("words"),
        F.lit(1).alias("weight"),
    )
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(weightCol="weight"),
        IndexToString(
            inputCol="prediction", outputCol="predicted_level", labels=LEVELS
        ),
    ]
    return Pipeline(stages=stages).fit(
        materialize(examples, "level-examples").unionByName(priors)
    )


def predict_levels(lines: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_level`` to a batch or streaming DataFrame of log lines, using only ``message``."""
    tokenized = lines.withColumn("words", mask_numbers("message")).withColumn(
        "words", split_on_blanks("words")
    )
    return model.transform(tokenized).select(*lines.columns, "predicted_level")
