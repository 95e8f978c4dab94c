"""Multinomial naive Bayes over spend features (label = spend type).

Training examples are weighted feature maps.  The model keeps summed
weights ``W(c, f)`` per label and feature and example counts ``N(c)`` per
label; both are sums, so adding examples in any number of batches equals
training once on all of them.  Scoring uses add-one smoothing:

    score(c, x) = ln(N(c)/N) + sum_f x(f) * ln((W(c,f) + 1) / (W(c) + V))

The model has one row per label and vocabulary feature.  Labels are type
codes and features are category names, so it is a few hundred rows at most;
prediction folds it into one column expression per label, evaluated
map-side over the wide share table with no join or shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.categories import CATEGORIES
from ..functions.types import clean_code

# Weights of a prototype's three ranked categories, most typical first.
PROTOTYPE_WEIGHTS = (0.53, 0.33, 0.14)
SMOOTHING = 1.0
SCORE_DIGITS = 9

_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def prototype_features(prototypes: DataFrame, label: str = "mbti") -> DataFrame:
    """``(label, feature, weight)``: ranked categories weighted by position.

    A category named twice in a row keeps the weight of its later position.
    """
    weights = F.array(*[F.lit(w) for w in PROTOTYPE_WEIGHTS])
    exploded = prototypes.select(label, F.posexplode(F.array("cat_1", "cat_2", "cat_3"))
                                 .alias("pos", "feature"))
    return (exploded.groupBy(label, "feature")
            .agg(F.max_by(weights[F.col("pos")], F.col("pos")).cast("double").alias("weight")))


def parse_examples(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate labelled examples: ``(accepted, rejected)``.

    Accepted rows are ``(example_id, label, features)`` with ``features`` a
    map from category to value.  An example is accepted when its label is a
    type code (after trimming and upper-casing) and ``d`` is a JSON object of
    numbers with at least one category key; other keys are dropped.
    Rejected rows carry a ``reason``.
    """
    doc = F.try_parse_json(F.col("d"))
    as_map = F.try_variant_get(doc, "$", "map<string,variant>")
    all_numbers = F.forall(F.map_values(as_map),
                           lambda v: F.schema_of_variant(v).rlike(_NUMERIC_VARIANT))
    values = F.transform_values(as_map, lambda k, v: F.variant_get(v, "$", "double"))
    features = F.map_filter(values, lambda k, v: k.isin(*CATEGORIES))
    checked = raw.select("example_id", "s_mbti", "d", clean_code(F.col("s_mbti")).alias("label"),
                         F.when(F.schema_of_variant(doc).startswith("OBJECT") & all_numbers,
                                features).alias("features"))
    reason = (F.when(F.col("label").isNull(), F.lit("invalid_label"))
              .when(F.col("features").isNull(), F.lit("invalid_features"))
              .when(F.size("features") == 0, F.lit("no_category")))
    tagged = checked.withColumn("reason", reason)
    accepted = tagged.where(F.col("reason").isNull()).select("example_id", "label", "features")
    rejected = tagged.where(F.col("reason").isNotNull()).select("example_id", "s_mbti", "d", "reason")
    return accepted, rejected


def example_values(accepted: DataFrame) -> DataFrame:
    """``(example_id, label)`` and one value column per category, 0 where it is missing."""
    return accepted.select("example_id", "label",
                           *[F.coalesce(F.col("features")[c], F.lit(0.0)).alias(c) for c in CATEGORIES])


def example_features_long(accepted: DataFrame) -> DataFrame:
    """``(example_id, label, feature, value)`` rows of accepted examples."""
    return accepted.select("example_id", "label", F.explode("features").alias("feature", "value"))


@dataclass
class NBCounts:
    """Sufficient statistics of the model: summed weights and example counts."""

    weights: DataFrame  # label, feature, weight
    labels: DataFrame   # label, n_examples

    def union(self, other: "NBCounts") -> "NBCounts":
        w = (self.weights.unionByName(other.weights).groupBy("label", "feature")
             .agg(F.sum("weight").alias("weight")))
        n = (self.labels.unionByName(other.labels).groupBy("label")
             .agg(F.sum("n_examples").alias("n_examples")))
        return NBCounts(w, n)


def counts_from_prototypes(prototypes: DataFrame) -> NBCounts:
    """Each prototype row is one example of its label."""
    feats = prototype_features(prototypes).select(F.col("mbti").alias("label"), "feature", "weight")
    labels = prototypes.groupBy(F.col("mbti").alias("label")).agg(F.count("*").alias("n_examples"))
    return NBCounts(feats.groupBy("label", "feature").agg(F.sum("weight").alias("weight")), labels)


def counts_from_examples(accepted: DataFrame) -> NBCounts:
    long = example_features_long(accepted)
    weights = long.groupBy("label", "feature").agg(F.sum("value").alias("weight"))
    labels = accepted.groupBy("label").agg(F.count("*").alias("n_examples"))
    return NBCounts(weights, labels)


def fit(counts: NBCounts, alpha: float = SMOOTHING) -> DataFrame:
    """The model table: one row per label and vocabulary feature.

    The label-by-feature grid comes from exploding the (bounded) label and
    vocabulary lists of one summary row, then the sparse weights are joined
    back; absent cells have weight 0 and still get a likelihood.
    """
    keys = (counts.labels.select("label", F.lit(None).cast("string").alias("feature"), "n_examples")
            .unionByName(counts.weights.select(F.lit(None).cast("string").alias("label"), "feature",
                                               F.lit(0).cast("bigint").alias("n_examples"))))
    summary = keys.agg(F.collect_set("label").alias("labels"), F.collect_set("feature").alias("vocab"),
                       F.sum("n_examples").alias("n_all"))
    grid = (summary.select(F.explode("labels").alias("label"), "vocab", "n_all",
                           F.size("vocab").alias("v"))
            .select("label", "v", "n_all", F.explode("vocab").alias("feature")))
    totals = counts.weights.groupBy("label").agg(F.sum("weight").alias("label_weight"))
    model = (grid.join(counts.weights, ["label", "feature"], "left")
             .join(totals, "label", "left")
             .join(counts.labels, "label"))
    weight = F.coalesce(F.col("weight"), F.lit(0.0))
    label_weight = F.coalesce(F.col("label_weight"), F.lit(0.0))
    return model.select(
        "label", "feature", weight.alias("weight"), label_weight.alias("label_weight"),
        F.col("n_examples").cast("bigint").alias("n_examples"),
        F.log(F.col("n_examples") / F.col("n_all")).alias("log_prior"),
        F.log((weight + F.lit(alpha)) / (label_weight + F.lit(alpha) * F.col("v"))).alias("log_likelihood"))


def fit_prototypes(prototypes: DataFrame) -> DataFrame:
    return fit(counts_from_prototypes(prototypes))


def model_terms(model: DataFrame, features) -> dict[str, tuple[float, dict[str, float]]]:
    """Fetch the model's part for ``features`` as ``{label: (log_prior, {feature: ll})}``.

    One row comes back per label, which is a type code, whatever else the
    vocabulary holds.
    """
    wanted = F.when(F.col("feature").isin(*features), F.struct("feature", "log_likelihood"))
    rows = model.groupBy("label").agg(F.first("log_prior").alias("prior"), F.collect_list(wanted).alias("lls")).collect()
    return {r["label"]: (r["prior"], dict(map(tuple, r["lls"]))) for r in rows}


def best_label(scores: dict[str, Column]) -> Column:
    """A struct with the ``label`` and ``score`` of the best label by rounded score, then name.

    An undefined score, as from the logarithm of a negative number, never wins.
    Each score is computed once; scores may be large expressions, and a plan
    that repeats them outgrows what the JVM compiles.
    """
    labels = sorted(scores)
    return F.array_min(F.transform(
        F.array(*[scores[label] for label in labels]),
        lambda score, k: F.when(score.isNotNull() & ~F.isnan(score), F.struct(
            (-F.round(score, SCORE_DIGITS)).alias("key"), F.get(F.lit(labels), k).alias("label"), score.alias("score")))))


def predict_columns(terms, feature: dict[str, Column]) -> Column:
    """The struct of :func:`best_label`.

    ``feature`` maps a category to its value column; vocabulary features
    without a column have value 0 and add nothing.
    """
    scores = {}
    for label, (prior, lls) in terms.items():
        score = F.lit(prior)
        for f, ll in sorted(lls.items()):
            if f in feature:
                score = score + F.coalesce(feature[f], F.lit(0.0)) * F.lit(ll)
        scores[label] = score
    return best_label(scores)


def predict_wide(df: DataFrame, model: DataFrame, cols=CATEGORIES, keep: list[str] | None = None) -> DataFrame:
    """Add ``pay_mbti`` and ``score`` to rows holding one value column per category."""
    terms = model_terms(model, cols)
    keep = keep if keep is not None else df.columns
    best = df.select(*keep, predict_columns(terms, {c: F.col(c) for c in cols}).alias("__best"))
    return best.select(*keep, F.col("__best.label").alias("pay_mbti"), F.col("__best.score").alias("score"))
