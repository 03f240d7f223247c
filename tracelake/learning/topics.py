"""Cluster unrouted questions into topics to identify missing skills."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    sqrt,
    when,
)

from tracelake.functions.text import collect_in_order
from tracelake.learning.words import WORD_FEATURES, words
from tracelake.operators.database import take_top_n
from tracelake.plans.joins import skew_aware_join
from tracelake.session import checkpoint, materialize

MAX_TOPICS = 48
TERMS_PER_TOPIC = 6
CLUSTERING_ITERATIONS = 10
FEATURES_PER_WORD = 64
# A topic word must be overrepresented in unrouted questions by at least this z-score.
MIN_EXCESS_SCORE = 2.0
# Clusters are merged when the Bhattacharyya coefficient of their word distributions reaches this threshold.
TOPIC_MERGE_THRESHOLD = 0.5
NO_TOPIC = 0
_NO_CLUSTER = -1


def cluster_unrouted_questions(
    questions: DataFrame, max_topics: int = MAX_TOPICS, seed: int = 0
) -> DataFrame:
    """Assign each unrouted question a `topic`, along with the topic's size and top terms.

    `questions` needs the columns `question` and `is_routed`. Routed questions act as a baseline: greetings and filler
    are equally common in both groups, so only words overrepresented in unrouted questions are used, with no cap on
    vocabulary size. Spherical k-means on the hashed words finds `max_topics` small clusters, and those with similar
    word distributions are merged; increase `max_topics` if none merge. Topics are numbered from 1 by descending
    size. Questions that are null or contain no topic word get topic 0.
    """
    passthrough_cols = questions.drop("is_routed").columns
    helper_cols = {
        "words": words(col("question")),
        "row_no": monotonically_increasing_id(),
    }
    questions = materialize(questions.withColumns(helper_cols))
    unrouted = questions.filter(~col("is_routed"))
    vocabulary = materialize(_select_topic_words(questions))
    terms = skew_aware_join(
        unrouted.selectExpr("row_no", "explode(words) AS word"),
        vocabulary,
        ["word"],
        ["row_no"],
        "semi",
    )
    question_terms = terms.groupBy("row_no").agg(
        sort_array(collect_list("word")).alias("terms")
    )

    clustered = materialize(
        _assign_clusters(question_terms, vocabulary.count(), max_topics, seed)
    )
    assignments = unrouted.join(clustered, "row_no", "left").fillna(
        _NO_CLUSTER, ["cluster"]
    )
    cluster_sizes = assignments.groupBy("cluster").agg(
        count("*").alias("topic_questions")
    )
    summaries = cluster_sizes.join(_get_top_terms(clustered), "cluster", "left").fillna(
        "", ["topic_terms"]
    )
    is_unclustered = col("cluster") == _NO_CLUSTER
    ranked = take_top_n(
        summaries,
        max_topics + 1,
        [is_unclustered, desc("topic_questions"), "topic_terms"],
        "rank",
    )
    topic = when(is_unclustered, NO_TOPIC).otherwise(col("rank")).alias("topic")
    return assignments.join(broadcast(ranked), "cluster").select(
        *passthrough_cols, topic, "topic_questions", "topic_terms"
    )


def _select_topic_words(questions: DataFrame) -> DataFrame:
    """Return the words that are significantly overrepresented in unrouted questions."""
    n_total, n_unrouted = questions.agg(count("*"), count_if(~col("is_routed"))).first()
    # Without routed questions as a baseline, this selects the most frequent words.
    base_rate = n_unrouted / n_total if 0 < n_unrouted < n_total else 0.5
    z_score = (count_if(~col("is_routed")) - base_rate * count("*")) / sqrt(
        count("*") * base_rate * (1 - base_rate)
    )
    scores = (
        questions.select(explode("words").alias("word"), "is_routed")
        .groupBy("word")
        .agg(z_score.alias("excess"))
    )
    return scores.filter(col("excess") >= MIN_EXCESS_SCORE).select("word")


def _assign_clusters(
    question_terms: DataFrame, vocab_size: int, max_topics: int, seed: int
) -> DataFrame:
    """Cluster rows by `terms`, merge similar clusters and add the resulting `cluster` id."""
    if not vocab_size:
        return question_terms.withColumn("cluster", lit(_NO_CLUSTER))
    n_features = min(WORD_FEATURES, FEATURES_PER_WORD * vocab_size)
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=n_features, binary=True
    )
    kmeans = KMeans(
        k=max_topics, seed=seed, maxIter=CLUSTERING_ITERATIONS, distanceMeasure="cosine"
    )
    model = kmeans.setWeightCol("count").fit(
        hashing_tf.transform(checkpoint(question_terms.groupBy("terms").count()))
    )
    merged_id = lit(_merge_similar_clusters(np.array(model.clusterCenters())).tolist())[
        col("prediction")
    ]
    return model.transform(hashing_tf.transform(question_terms)).select(
        *question_terms.columns, merged_id.alias("cluster")
    )


def _get_top_terms(clustered: DataFrame) -> DataFrame:
    """Return the most frequent terms in each cluster."""
    counts = (
        clustered.select("cluster", explode("terms").alias("word"))
        .groupBy("cluster", "word")
        .count()
    )
    term_rank = row_number().over(
        Window.partitionBy("cluster").orderBy(desc("count"), "word")
    )
    top_terms = counts.withColumn("place", term_rank).filter(
        col("place") <= TERMS_PER_TOPIC
    )
    return top_terms.groupBy("cluster").agg(
        array_join(collect_in_order(top_terms.word, "place"), ", ").alias("topic_terms")
    )


def _merge_similar_clusters(centroids: np.ndarray) -> np.ndarray:
    """Greedily merge similar clusters and return the representative cluster id for each centroid."""
    labels = np.arange(len(centroids))
    weights = centroids[:, centroids.any(axis=0)]
    while True:
        sqrt_probs = np.sqrt(weights / weights.sum(axis=1, keepdims=True))
        similarity = (sqrt_probs @ sqrt_probs.T) * (labels[:, None] != labels)
        i, j = np.unravel_index(similarity.argmax(), similarity.shape)
        if similarity[i, j] < TOPIC_MERGE_THRESHOLD:
            return labels
        merge_mask = np.isin(labels, labels[[i, j]])
        labels[merge_mask], weights[merge_mask] = labels[i], weights[i] + weights[j]
