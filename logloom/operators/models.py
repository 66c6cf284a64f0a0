"""Learned estimates over request logs with Spark MLlib.

Consumers and requests are described by bags of tokens (``app=<id>``,
``cat=<IAB code>``, ``dev=<model>`` ...).  Bags are built with grouped
aggregation, so a consumer's many rows collapse to its distinct tokens before
any model sees them; the tokens are hashed into a fixed-width sparse vector
and fed to MLlib's distributed estimators (multinomial naive Bayes, which
fits in one aggregation pass, and k-means).
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, Normalizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.schemas import ZERO_CONSUMER_ID
from logloom.sources.tables import materialize

HASH_FEATURES = 1 << 16


def code_tokens(col: str, prefix: str) -> "F.Column":
    """Tokens from a comma list of codes, each trimmed, upper-cased and cut at '-'."""
    parts = F.split(F.coalesce(F.col(col), F.lit("")), ",")
    cleaned = F.transform(parts, lambda p: F.split(F.upper(F.trim(p)), "-")[0])
    return F.transform(F.filter(cleaned, lambda p: p != ""), lambda p: F.concat(F.lit(prefix), p))


def value_token(col: str, prefix: str) -> "F.Column":
    return F.when(F.col(col).isNotNull(), F.array(F.concat(F.lit(prefix), F.col(col).cast("string")))).otherwise(
        F.array().cast("array<string>")
    )


def token_bags(df: DataFrame, key: str, tokens: list) -> DataFrame:
    """``(key, tokens)``: the distinct tokens of each key, from array-valued token columns.

    Every key gets a constant ``bias`` token, so keys without any other
    token still have a bag (and a prediction).
    """
    exploded = df.select(key, F.explode(F.concat(F.array(F.lit("bias")), *tokens)).alias("token"))
    return (
        exploded.groupBy(key, "token").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(key)
        .agg(F.collect_list("token").alias("tokens"))
    )


def known_consumers(df: DataFrame) -> DataFrame:
    return df.where(F.col("consumer_id").isNotNull() & (F.col("consumer_id") != ZERO_CONSUMER_ID))


class TokenClassifier:
    """A label index plus a hashed-token naive Bayes model, fitted on labelled bags."""

    def __init__(self, labels, model: PipelineModel):
        self.labels = list(labels)
        self.model = model

    def classify(self, bags: DataFrame) -> DataFrame:
        """Bags with ``predicted`` (the label value) and ``probability`` (per label index)."""
        scored = self.model.transform(bags)
        back = IndexToString(inputCol="prediction", outputCol="predicted", labels=self.labels)
        return back.transform(scored)


def fit_classifier(
    bags: DataFrame, labels: DataFrame, key: str, label_col: str, smoothing: float = 0.5
) -> TokenClassifier:
    """Fit a hashed-token multinomial naive Bayes model of ``label_col`` on labelled bags.

    Training is one distributed aggregation of token counts per label.
    """
    train = bags.join(labels.select(key, label_col), key)
    indexer = StringIndexer(inputCol=label_col, outputCol="label", handleInvalid="skip").fit(train)
    model = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=HASH_FEATURES, binary=True),
            NaiveBayes(smoothing=smoothing, modelType="multinomial"),
        ]
    ).fit(indexer.transform(train))
    return TokenClassifier(indexer.labels, model)


def consumer_bags(requests: DataFrame, categories: DataFrame | None = None, devices: bool = False) -> DataFrame:
    """Token bags per known consumer: apps and request categories (plus metadata categories, devices)."""
    tokens = [value_token("app_id", "app="), code_tokens("request_category", "cat=")]
    cols = ["consumer_id", "app_id", "request_category"]
    if devices:
        tokens += [value_token("mobile_device_model", "dev="), value_token("mobile_device_os", "os=")]
        cols += ["mobile_device_model", "mobile_device_os"]
    rows = known_consumers(requests).select(*cols)
    bags = token_bags(rows, "consumer_id", tokens)
    if categories is None:
        return bags
    meta = token_bags(known_consumers(categories), "consumer_id", [code_tokens("iab_category", "iab=")])
    merged = bags.unionByName(meta).groupBy("consumer_id").agg(F.flatten(F.collect_list("tokens")).alias("tokens"))
    return merged


def predict_gender(bags: DataFrame, labels: DataFrame) -> DataFrame:
    """``(consumer_id, predicted_gender, p_male)`` for consumers without a label.

    ``labels`` holds ``(consumer_id, gender)``; rows with a null gender are
    the ones to predict.
    """
    bags, labels = materialize(bags), materialize(labels)  # read by the fit and the scoring
    labelled = labels.where(F.col("gender").isNotNull())
    model = fit_classifier(bags, labelled, "consumer_id", "gender")
    unlabelled = bags.join(labels.where(F.col("gender").isNull()).select("consumer_id"), "consumer_id")
    scored = model.classify(unlabelled)
    male = model.labels.index("M") if "M" in model.labels else None
    p_male = vector_to_array("probability")[male] if male is not None else F.lit(0.0)
    return scored.select(
        "consumer_id",
        F.when(p_male >= 0.5, F.lit("M")).otherwise(F.lit("F")).alias("predicted_gender"),
        p_male.cast("double").alias("p_male"),
    )


def top_level_category(col: str) -> "F.Column":
    """``'IAB2-6'`` -> ``'IAB2'``: trimmed, upper-cased part before the first '-'."""
    return F.split(F.upper(F.trim(F.col(col))), "-")[0]


def request_bags(reduced: DataFrame) -> DataFrame:
    """Token bags per request id from the request's own columns."""
    tokens = [
        value_token("app_id", "app="),
        value_token("app_bundle", "bundle="),
        code_tokens("request_category", "cat="),
        value_token("consumer_id", "who="),
    ]
    rows = reduced.where(F.col("request_id").isNotNull()).select(
        "request_id", "app_id", "app_bundle", "request_category", "consumer_id"
    )
    return token_bags(rows, "request_id", tokens)


def predict_category(reduced: DataFrame) -> DataFrame:
    """``(request_id, predicted_category)`` for request ids whose rows all lack a category."""
    labelled = (
        reduced.where(F.col("iab_category").isNotNull() & F.col("request_id").isNotNull())
        .select("request_id", top_level_category("iab_category").alias("category"))
        .groupBy("request_id")
        .agg(F.min("category").alias("category"))
    )
    bags, labelled = materialize(request_bags(reduced)), materialize(labelled)  # read by the fit and the scoring
    model = fit_classifier(bags, labelled, "request_id", "category")
    missing = bags.join(labelled.select("request_id"), "request_id", "left_anti")
    return model.classify(missing).select("request_id", F.col("predicted").alias("predicted_category"))


def predict_decade(bags: DataFrame, labels: DataFrame) -> DataFrame:
    """``(consumer_id, predicted_decade, confidence)`` for consumers without a birth year."""
    bags, labels = materialize(bags), materialize(labels)  # read by the fit and the scoring
    labelled = labels.where(F.col("birth_year").isNotNull()).select(
        "consumer_id", (F.floor(F.col("birth_year") / 10) * 10).cast("string").alias("decade")
    )
    model = fit_classifier(bags, labelled, "consumer_id", "decade")
    unlabelled = bags.join(labels.where(F.col("birth_year").isNull()).select("consumer_id"), "consumer_id")
    return model.classify(unlabelled).select(
        "consumer_id",
        F.col("predicted").cast("int").alias("predicted_decade"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def cluster_points(points: DataFrame, cols, k: int, seed: int = 7, prefix: str = "center_") -> DataFrame:
    """k-means over numeric columns; adds ``cluster`` and the cluster's center coordinates."""
    assembled = VectorAssembler(inputCols=list(cols), outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=40).fit(assembled)
    centers = model.clusterCenters()
    out = model.transform(assembled).drop("features")
    for i, c in enumerate(cols):
        lookup = F.array(*[F.lit(float(center[i])) for center in centers])
        out = out.withColumn(f"{prefix}{c}", F.element_at(lookup, F.col("cluster") + 1))
    return out.withColumn("cluster", F.col("cluster").cast("int"))


def segment_bags(bags: DataFrame, k: int, seed: int = 11) -> DataFrame:
    """k-means segments over L2-normalised hashed token vectors."""
    tf = HashingTF(inputCol="tokens", outputCol="raw", numFeatures=1 << 12, binary=False).transform(bags)
    normed = Normalizer(inputCol="raw", outputCol="features").transform(tf)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=40).fit(normed)
    return model.transform(normed).select("consumer_id", F.col("segment").cast("int"), F.size("tokens").alias("tokens"))
