"""Short-text classifier used to predict tone and team labels."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    concat,
    concat_ws,
    count,
    element_at,
    lit,
    sqrt,
    transform,
)

from fantally.functions import text as T
from fantally.functions.posts import replace_hashtags
from fantally.sources import outputs

_FEATURES = 1 << 15
_SMOOTHING = 0.05


def _with_terms(df: DataFrame) -> DataFrame:
    """Add the unigrams and bigrams of ``text``. Bigrams capture negations such as "not good"."""
    bigrams = transform(
        T.adjacent_pairs("_words"),
        lambda pair: concat_ws(" ", pair["first"], pair["second"]),
    )
    tokenized = df.withColumn("_words", T.words(replace_hashtags("text")))
    return tokenized.withColumn("_terms", concat("_words", bigrams))


class TextClassifier:
    """Naive Bayes classifier over the hashed terms of a ``text`` column, excluding hashtags.

    Training is a single aggregation, and the model size does not depend on the amount of text.
    Prediction is a projection, so it needs no shuffle and supports streaming DataFrames.
    """

    def __init__(self, model: PipelineModel):
        self._model = model

    @classmethod
    def fit(
        cls, examples: DataFrame, label_col: str, downweight_duplicates: bool = True
    ) -> "TextClassifier":
        """Train on the non-null column ``label_col``. With no examples, the model predicts null.

        With ``downweight_duplicates``, n copies of an example get a total weight of sqrt(n), so
        one heavily duplicated text cannot dominate its label. This requires shuffling the texts.
        """
        if examples.isEmpty():
            return cls(PipelineModel([]))
        if downweight_duplicates:
            weighted = examples.groupBy("text", label_col).agg(
                sqrt(count("*")).alias("_weight")
            )
        else:
            weighted = examples.select("text", label_col, lit(1.0).alias("_weight"))
        stages = [
            StringIndexer(
                inputCol=label_col, outputCol="_class", stringOrderType="alphabetAsc"
            ),
            HashingTF(
                inputCol="_terms",
                outputCol="_features",
                numFeatures=_FEATURES,
                binary=True,
            ),
            NaiveBayes(
                featuresCol="_features", labelCol="_class", weightCol="_weight"
            ).setSmoothing(_SMOOTHING),
        ]
        return cls(Pipeline(stages=stages).fit(_with_terms(weighted)))

    def predict(self, df: DataFrame, prediction_col: str) -> DataFrame:
        """Add the most likely label as ``prediction_col`` and its probability as ``confidence``."""
        if not self._model.stages:
            null = lit(None)
            return df.withColumns(
                {prediction_col: null.cast("string"), "confidence": null.cast("double")}
            )
        indexer, hashing_tf, naive_bayes = self._model.stages
        probability_only_params = {
            naive_bayes.rawPredictionCol: "",
            naive_bayes.predictionCol: "",
        }
        label_position = array_position("_chances", col("confidence")).cast("int")
        return (
            naive_bayes.transform(
                hashing_tf.transform(_with_terms(df)), probability_only_params
            )
            .withColumn("_chances", vector_to_array("probability"))
            .withColumn("confidence", array_max("_chances"))
            .withColumn(prediction_col, element_at(lit(indexer.labels), label_position))
            .select(*df.columns, prediction_col, "confidence")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model as the next version under ``path``."""
        outputs.publish_model(spark, self._model, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextClassifier":
        """Load the latest model version published under ``path``."""
        return cls(PipelineModel.load(outputs.get_published_folder(spark, path)))


def accuracy_per_label(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return the number of ``examples`` and the prediction ``accuracy`` for each true label."""
    is_correct = col(label_col).eqNullSafe(col(prediction_col))
    return predictions.groupBy(label_col).agg(
        count("*").alias("examples"), avg(is_correct.cast("double")).alias("accuracy")
    )
