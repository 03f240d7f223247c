"""Tokenization and bag-of-words features for questions."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, lit, regexp_extract_all

from tracelake.functions.text import ascii_lower, null_to_empty

# Number of hashed features. Feature hashing keeps model size independent of the log's vocabulary.
WORD_FEATURES = 1 << 16


def words(text: Column) -> Column:
    """Tokenize `text` into distinct runs of Unicode letters, combining marks and digits, lowercasing ASCII letters."""
    return array_distinct(
        regexp_extract_all(
            ascii_lower(null_to_empty(text)), lit(r"[\p{L}\p{M}\p{N}]+"), 0
        )
    )


def with_word_features(questions: DataFrame) -> DataFrame:
    """Add `features`, a hashed binary bag-of-words vector of `question`."""
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=WORD_FEATURES, binary=True
    )
    return hashing_tf.transform(
        questions.withColumn("words", words(col("question")))
    ).drop("words")
