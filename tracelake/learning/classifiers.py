"""Text classifiers that predict a question's skill and its risk of hitting the step limit."""

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit

from tracelake.learning.words import with_word_features

# Additive smoothing. Kept small because most hashed features never occur and would otherwise dominate rare skills.
ROUTER_SMOOTHING = 0.05
# L2 regularization strength. Divided by the number of training examples, so its effect shrinks as the log grows.
RISK_REGULARIZATION = 10.0
RISK_ITERATIONS = 20


def predict_skills(training_data: DataFrame, questions: DataFrame) -> DataFrame:
    """Train a naive Bayes classifier on `question` and `skill`, and add `predicted_skill` to `questions`.

    Returns an empty DataFrame if `training_data` is empty.
    """
    label_indexer = StringIndexer(inputCol="skill", outputCol="label").fit(
        training_data
    )
    if len(label_indexer.labels) < 2:
        only_skill = explode(lit(label_indexer.labels).cast("array<string>"))
        return questions.withColumn("predicted_skill", only_skill)
    model = NaiveBayes(smoothing=ROUTER_SMOOTHING).fit(
        label_indexer.transform(with_word_features(training_data))
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_skill", labels=label_indexer.labels
    )
    predictions = label_decoder.transform(
        model.transform(with_word_features(questions))
    )
    return predictions.select(*questions.columns, "predicted_skill")


def predict_step_limit(training_data: DataFrame, questions: DataFrame) -> DataFrame:
    """Train a logistic regression model on `question` and `hit_limit`, and add the predicted `risk` to `questions`.

    Returns an empty DataFrame unless `training_data` contains both classes.
    """
    n_examples, n_positives = training_data.agg(
        count("*"), count_if("hit_limit")
    ).first()
    if n_positives in (0, n_examples):
        return questions.limit(0).withColumn("risk", lit(0.0))
    # Disable standardization so that regularization shrinks the weights of rare words the most.
    estimator = LogisticRegression(
        regParam=RISK_REGULARIZATION / n_examples,
        standardization=False,
        maxIter=RISK_ITERATIONS,
    )
    model = estimator.fit(
        with_word_features(training_data).withColumn(
            "label", col("hit_limit").cast("double")
        )
    )
    predictions = model.transform(with_word_features(questions))
    return predictions.select(
        *questions.columns,
        F.round(vector_to_array(col("probability"))[1], 6).alias("risk")
    )
