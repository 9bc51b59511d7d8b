"""Naive Bayes on sets of tokens, with the model stored as a table of (token, label, count).

Token and label cardinalities are unbounded, and every label is a candidate for every row. Scoring
each (row, label) pair would amount to a cross join wherever a token is common, so rows are scored
in steps. The first gives each label a baseline score, as if it matched none of the row's tokens.
Later steps add tokens in tiers, from those that occur with many labels to those with few.

A step updates only the labels that co-occur with its tokens, and is computed once for all rows
that match up to that step. Scores never decrease, so the maximum over all steps is the best final
score.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    explode_outer,
    expm1,
    floor,
    inline,
    lit,
    log,
    log1p,
    min_by,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
)

from tillhouse.sources.scratch import saved

SMOOTHING = 0.05
# Tokens in a tier have the same label count to within this factor. It affects only performance.
TIER_FACTOR = 8.0
# Rounding prevents floating-point summation order from breaking ties or changing the output.
ROUNDING_DIGITS = 9


def classify(examples: DataFrame, key: str) -> DataFrame:
    """Train on the `train` split to predict `label` from `tokens`; add `predicted` and `confidence`.

    The confidence is the posterior probability, normalized over all labels. Both columns are null
    if the training set is empty.
    """
    examples = saved(examples.withColumn("tokens", array_distinct("tokens")))
    training = examples.filter(col("split") == "train")
    token_counts = training.select(explode("tokens").alias("token"), "label")
    token_counts = saved(token_counts.groupBy("token", "label").count())
    total_tokens = coalesce(F.sum(size("tokens")), lit(0))
    label_stats = saved(
        training.groupBy("label").agg(
            count("*").alias("rows"), total_tokens.alias("uses")
        )
    )
    tier = floor(log(TIER_FACTOR, count("*")))
    token_tiers = saved(token_counts.groupBy("token").agg(tier.alias("tier")))

    steps = saved(_build_scoring_steps(examples, key, token_tiers))
    distinct_steps = saved(steps.drop(key).dropDuplicates(["step"]))
    best_per_step = saved(
        _select_best_label(
            _compute_label_scores(
                distinct_steps, token_counts, label_stats, token_tiers.count()
            ),
            "step",
        )
    )
    predictions = _select_best_label(
        steps.select(key, "step").join(best_per_step, "step"), key
    ).select(
        key,
        col("label").alias("predicted"),
        F.round(exp(col("score") - col("mass")), ROUNDING_DIGITS).alias("confidence"),
    )

    majority_label = label_stats.agg(
        min_by("label", struct(-col("rows"), "label"))
    ).scalar()
    majority_prior = label_stats.agg(F.max("rows") / F.sum("rows")).scalar()
    return examples.join(predictions, key, "left").select(
        *examples.drop("tokens").columns,
        coalesce("predicted", majority_label).alias("predicted"),
        coalesce("confidence", majority_prior).alias("confidence"),
    )


def _build_scoring_steps(
    examples: DataFrame, key: str, token_tiers: DataFrame
) -> DataFrame:
    """Build the scoring steps for each row that has in-vocabulary tokens.

    `added` holds the step's tokens and `earlier` those of previous steps. `size` is the row's
    in-vocabulary token count, and `step` is a hash shared by identical steps.
    """

    def sort_tokens(entries: Column) -> Column:
        return sort_array(entries["token"])

    def build_step(tier: Column) -> Column:
        return struct(
            size("known").alias("size"),
            sort_tokens(F.filter("known", lambda entry: entry.tier > tier)).alias(
                "earlier"
            ),
            sort_tokens(F.filter("known", lambda entry: entry.tier == tier)).alias(
                "added"
            ),
        )

    baseline_tier = array(array_max("known.tier") + 1)
    return (
        examples.select(key, explode("tokens").alias("token"))
        .join(token_tiers, "token")
        .groupBy(key)
        .agg(collect_list(struct("tier", "token")).alias("known"))
        .select(
            key, inline(transform(array_union(baseline_tier, "known.tier"), build_step))
        )
        .withColumn(
            "step", unhex(sha2(to_json(struct("size", "earlier", "added")), 256))
        )
    )


def _compute_label_scores(
    steps: DataFrame, token_counts: DataFrame, label_stats: DataFrame, vocab_size: int
) -> DataFrame:
    """Compute the unnormalized joint probability of the row and each label that a step updates.

    `score` is the log probability after the step; `mass` is the log of the probability it added.
    """
    evidence = F.sum(log1p(coalesce("count", lit(0)) / SMOOTHING))
    incremental = (
        steps.select("step", explode("added").alias("token"))
        .join(token_counts, "token")
        .groupBy("step", "label")
        .agg(evidence.alias("gain"))
        .join(
            steps.select("step", "size", explode_outer("earlier").alias("token")),
            "step",
        )
        .join(token_counts, ["token", "label"], "left")
        .groupBy("step", "size", "label", "gain")
        .agg((evidence + col("gain")).alias("evidence"))
        .select(
            "step",
            "size",
            "label",
            "evidence",
            (-expm1(-col("gain"))).alias("new_share"),
        )
    )
    baseline = (
        steps.filter(size("added") == 0)
        .crossJoin(label_stats)
        .select("step", "size", "label")
        .withColumns({"evidence": lit(0.0), "new_share": lit(1.0)})
    )
    log_normalizer = col("size") * log(col("uses") + SMOOTHING * vocab_size)
    score = log("rows") + col("evidence") - log_normalizer
    return (
        baseline.unionByName(incremental)
        .join(label_stats, "label")
        .select(
            "step",
            "label",
            score.alias("score"),
            (score + log("new_share")).alias("mass"),
        )
    )


def _select_best_label(scores: DataFrame, key: str) -> DataFrame:
    """Return the best `label` per key, with its `score` and the log-sum-exp of `mass`."""
    with_max_score = scores.withColumn(
        "best", F.max("score").over(Window.partitionBy(key))
    )
    return with_max_score.groupBy(key).agg(
        min_by("label", struct(-F.round("score", ROUNDING_DIGITS), "label")).alias(
            "label"
        ),
        F.max("best").alias("score"),
        (F.max("best") + log(F.sum(exp(col("mass") - col("best"))))).alias("mass"),
    )
