"""Topic modelling of books with latent Dirichlet allocation (LDA) over their nouns."""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct

from tallymill.models.allocation import fit_lda
from tallymill.operators.words import count_words
from tallymill.sources.workspace import Measured


def fit_topics(
    books: Measured, lexicon: DataFrame, n_topics: int, max_iter: int = 20
) -> PipelineModel | None:
    """Fit an LDA pipeline on the books' ``words`` arrays, or return None if they contain no nouns.

    The vocabulary is every lexicon noun that occurs, so the lexicon bounds the model size. Counts are weighted by
    inverse document frequency (IDF) so that common nouns do not dominate every topic. Each iteration scans all books.
    """
    doc_freqs = count_words(books.rows, array_distinct("words")).join(
        lexicon.select("word"), "word"
    )
    nouns = sorted(doc_freqs.collect(), key=lambda row: (-row.n, row.word))
    if not nouns:
        return None
    vectorizer = CountVectorizerModel.from_vocabulary(
        [row.word for row in nouns], inputCol="words", outputCol="counts"
    )
    idf = Vectors.dense([math.log((books.n_rows + 1) / row.n) for row in nouns])
    idf_scaler = ElementwiseProduct(
        scalingVec=idf, inputCol="counts", outputCol="features"
    )
    features = idf_scaler.transform(vectorizer.transform(books.rows))
    lda = LDA(
        k=n_topics, maxIter=max_iter, subsamplingRate=1.0, learningOffset=4.0, seed=0
    )
    return PipelineModel([vectorizer, idf_scaler, fit_lda(lda, features, len(nouns))])


def get_top_nouns(model: PipelineModel, n_nouns: int) -> list[list[str]]:
    """Return each topic's top nouns, ranked by both frequency in the topic and specificity to it."""
    vectorizer, _, lda_model = model.stages
    counts = lda_model.topicsMatrix().toArray()
    relevance = counts**2 / counts.sum(axis=1, keepdims=True)
    return [
        [vectorizer.vocabulary[i] for i in (-scores).argsort(kind="stable")[:n_nouns]]
        for scores in relevance.T
    ]


def infer_topic_distributions(
    model: PipelineModel, books: DataFrame, key: str
) -> DataFrame:
    """Return ``(key, topic, share)`` rows with 1-based topics. Books without known nouns get a uniform distribution."""
    distributions = model.transform(books).select(
        key, vector_to_array("topicDistribution").alias("shares")
    )
    shares_or_uniform = "if(array_max(shares) > 0, shares, array_repeat(1 / size(shares), size(shares)))"
    exploded = distributions.selectExpr(
        key, f"posexplode({shares_or_uniform}) AS (place, share)"
    )
    return exploded.selectExpr(key, "place + 1 AS topic", "share")
