"""Mixing to target weights with soft domain membership.

A classifier trained on labelled documents gives every document a probability per domain.
Each document gets a rate: how many times it is expected to appear in the mix. The rates
start at one and follow the projected gradient of a weighted least-squares problem until
the expected tokens of every domain match the targets; they never fall below zero. A step
is one distributed sum per domain, and the rates are a function of the few sums so far, so
no table is rewritten.

Defined cases: null and blank texts have no tokens and keep the rate one. If the labelled
documents show fewer than two domains, every document belongs to the one seen (or the
first domain). Targets of domains without any tokens cannot be met and are left out.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestcensus.llm.common import WHITE, small_side, stored, table

#: Expected share of the mix's tokens by domain; the order numbers the domains.
TARGETS = {"clean": 0.97, "low_quality": 0.02, "toxic": 0.01}
FEATURES = 1 << 16
MAX_LABELLED = 20_000


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), WHITE), "")


def domain_posteriors(docs: DataFrame, labels: DataFrame, domains: int, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``doc_id, tokens, posterior`` for every document.

    ``labels`` has ``doc_id`` and ``domain`` (a number below ``domains``). The classifier is
    fitted on at most ``max_labelled`` of them, chosen by a hash of the id.
    """
    chosen = stored(labels.groupBy("doc_id").agg(F.min("domain").cast("double").alias("domain")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(max_labelled), "labelled_sample")
    tf, unit = HashingTF(numFeatures=FEATURES, inputCol="words", outputCol="counts"), Normalizer(inputCol="counts", outputCol="features")
    features = lambda df: unit.transform(tf.transform(df))
    sample = stored(features(docs.join(small_side(chosen), "doc_id").select("domain", _words(F.col("text")).alias("words"))).select(
        "domain", "features"), "labelled_features")
    seen = [r["domain"] for r in sample.select("domain").distinct().collect()]
    words = docs.select("doc_id", _words(F.col("text")).alias("words"))
    if len(seen) < 2:
        only = int(seen[0]) if seen else 0
        return words.select("doc_id", F.size("words").alias("tokens"), F.array(*[F.lit(float(k == only)) for k in range(domains)]).alias("posterior"))
    # Every partition sends a gradient of all features in every step; the bounded sample needs only a few.
    model = LogisticRegression(family="multinomial", labelCol="domain", regParam=0.01, maxIter=60).fit(sample.coalesce(4))
    posterior = vector_to_array("probability")
    return model.transform(features(words)).select(
        "doc_id", F.size("words").alias("tokens"),
        F.array(*[F.coalesce(F.get(posterior, F.lit(k)), F.lit(0.0)) for k in range(domains)]).alias("posterior"))


def fit_rates(members: DataFrame, targets: list[float], tolerance: float = 1e-3) -> tuple[Column, list[float]]:
    """The rate as an expression over ``posterior``, and the expected share of each domain it reaches.

    Steps end when every domain is within ``tolerance`` of the whole, or when a step no
    longer brings the worst one closer.
    """
    parts = range(len(targets))
    p = [F.get("posterior", F.lit(k)) for k in parts]

    def totals(rate: Column) -> list[float]:
        sums = members.agg(*[F.sum(F.col("tokens") * p[k] * rate) for k in parts]).first()
        return [float(x or 0.0) for x in sums]

    rate = F.lit(1.0)
    mass = current = totals(rate)
    whole = sum(mass)
    reachable = sum(t for t, m in zip(targets, mass) if m > 0)
    if not whole or not reachable:
        return rate, mass
    wanted = [whole * t / reachable if m > 0 else 0.0 for t, m in zip(targets, mass)]
    worst = lambda found: max(abs(a - b) for a, b in zip(found, wanted)) / whole
    error = worst(current)
    # The steps so far are folded over each document: rate = max(0, rate - posterior . step).
    steps: list[list[float]] = []
    while error > tolerance:
        steps.append([(a - b) / m if m > 0 else 0.0 for a, b, m in zip(current, wanted, mass)])
        folded = F.aggregate(
            F.array(*[F.array(*map(F.lit, s)) for s in steps]), F.lit(1.0),
            lambda r, s: F.greatest(F.lit(0.0), r - sum((p[k] * F.get(s, F.lit(k)) for k in parts), F.lit(0.0))))
        found = totals(folded)
        if worst(found) > 0.999 * error:
            break
        rate, current, error = folded, found, worst(found)
    return rate, [x / sum(current) for x in current]


def mix_to_targets(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS,
                   max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Per document: ``tokens``, ``posterior`` (one number per domain of ``targets``) and ``rate``."""
    members = stored(domain_posteriors(docs, labels, len(targets), max_labelled), "domain_posteriors")
    rate, _ = fit_rates(members, list(targets.values()))
    return members.withColumn("rate", F.when(F.col("tokens") > 0, rate).otherwise(1.0))


def label_domains(labels: DataFrame) -> DataFrame:
    """``doc_id, domain`` in the order of ``TARGETS``."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 0, 1).otherwise(0).alias("domain"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The rate of every document, with its domain posteriors as columns."""
    mixed = mix_to_targets(table(spark, folder, "documents"), label_domains(table(spark, folder, "labels")))
    return mixed.select("doc_id", "tokens", *[F.get("posterior", F.lit(k)).alias(name) for k, name in enumerate(TARGETS)], "rate")
