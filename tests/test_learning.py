"""Tests for model accuracy on held-out data and behaviour on small or edge-case inputs."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from math import prod

import numpy as np
import pytest

from tests.builders import make_silver
from tests.helpers import records, values
from tillhouse.learning import anomalies, catalogue, naive_bayes, recommend, segments
from tillhouse.queries import models


def test_category_prediction_beats_majority_class_baseline(spark, sample):
    rows = records(models.predict_category(spark, sample))
    train_label_counts = Counter(
        row["label"] for row in rows if row["split"] == "train"
    )
    test_rows = [row for row in rows if row["split"] == "test"]
    accuracy = np.mean([row["predicted"] == row["label"] for row in test_rows])
    baseline = np.mean(
        [train_label_counts.most_common(1)[0][0] == row["label"] for row in test_rows]
    )
    assert accuracy >= baseline + 0.30
    assert all(
        row["predicted"] in train_label_counts and 0 <= row["confidence"] <= 1
        for row in rows
    )


def test_brand_imputation_beats_majority_class_baseline(spark, sample):
    rows = records(models.impute_brand(spark, sample))
    test_rows = [row for row in rows if row["split"] == "test"]
    accuracy = np.mean([row["suggested_brand"] == row["brand"] for row in test_rows])
    baseline = max(Counter(row["brand"] for row in test_rows).values()) / len(test_rows)
    assert accuracy >= baseline + 0.25
    assert all(
        row["suggested_brand"].strip() and 0 <= row["confidence"] <= 1 for row in rows
    )


def test_brand_suggestion_handles_high_cardinality_labels(spark):
    products_df = spark.range(5 * 10_500).selectExpr(
        "id AS product_id",
        "concat('brand', id div 5) AS brand",
        "concat('soap by ', brand, ' model', id) AS title",
        "'bath' AS category",
        "id % 50 AS price",
    )
    suggestions = values(
        catalogue.suggest_brands(products_df), "brand", "suggested_brand"
    )
    assert len(suggestions) == 10_500 and all(
        brand == suggested for brand, suggested in suggestions
    )


def test_brands_without_unique_tokens_are_predicted_from_shared_tokens(spark):
    products_df = spark.range(5 * 100).selectExpr(
        "id AS product_id",
        "concat('brand', id div 5) AS brand",
        "concat('colour', id div 50, ' shape', id div 5 % 10) AS title",
        "'bath' AS category",
        "1 AS price",
    )
    suggestions = values(
        catalogue.suggest_brands(products_df), "brand", "suggested_brand"
    )
    assert (
        sum(brand == suggested for brand, suggested in suggestions)
        == len(suggestions)
        == 100
    )


def test_naive_bayes_predictions_and_confidences_match_brute_force(spark):
    rng = random.Random(4)

    def random_tokens(count):
        return sorted({f"word{int(300 ** rng.random())}" for _ in range(count)})

    train_rows = [
        (f"label{rng.randrange(90)}", random_tokens(rng.randint(1, 8)))
        for _ in range(500)
    ]
    train_rows += [("wordless", [])] * 3 + [
        (f"label{n}", ["everywhere"]) for n in range(90)
    ]
    test_docs = [
        [],
        ["unseen"],
        random_tokens(900),
        *([*random_tokens(4), "everywhere", "unseen"] for _ in range(40)),
    ]
    examples = [("train", *row) for row in train_rows] + [
        ("test", None, tokens) for tokens in test_docs
    ]
    label_counts = Counter(label for label, _ in train_rows)
    tokens_per_label = Counter(label for label, tokens in train_rows for _ in tokens)
    token_label_counts = Counter(
        (token, label) for label, tokens in train_rows for token in tokens
    )
    vocabulary = {token for token, _ in token_label_counts}
    smoothing = Fraction(str(naive_bayes.SMOOTHING))

    def joint_likelihood(label, tokens):
        total = tokens_per_label[label] + smoothing * len(vocabulary)
        known_tokens = vocabulary.intersection(tokens)
        return label_counts[label] * prod(
            (token_label_counts[token, label] + smoothing) / total
            for token in known_tokens
        )

    examples_df = spark.createDataFrame(
        [(row_id, *row) for row_id, row in enumerate(examples)],
        "id long, split string, label string, tokens array<string>",
    )
    actual = values(
        naive_bayes.classify(examples_df, "id"), "id", "predicted", "confidence"
    )
    for (_, _, tokens), (_, predicted, confidence) in zip(
        examples, actual, strict=True
    ):
        likelihoods = {
            label: joint_likelihood(label, tokens) for label in sorted(label_counts)
        }
        assert predicted == max(likelihoods, key=likelihoods.get)
        assert confidence == pytest.approx(
            float(likelihoods[predicted] / sum(likelihoods.values()))
        )


def test_held_out_labels_do_not_leak_into_training(spark):
    held_out_rows = [
        {"product_id": 5, "category": "toys"},
        {"product_id": 6, "category": " "},
    ]
    train_rows = [
        {"product_id": 1, "category": " Bath", "title": " ", "brand": None, "price": -1}
    ]

    def predict(products):
        predictions_df = catalogue.predict_categories(
            make_silver(spark, products).products
        )
        return values(predictions_df, "split", "predicted", "confidence")

    assert predict(held_out_rows) == [("test", None, None), ("unlabelled", None, None)]
    assert predict(held_out_rows + train_rows) == [
        (split, "bath", 1.0) for split in ("test", "train", "unlabelled")
    ]


def test_recommendations_beat_popularity_baseline_on_held_out_carts(
    spark, sample, duck
):
    lines = duck.sql(
        """SELECT user_id, product_id, product_id IN (SELECT product_id FROM silver_products),
                cart_id = max(cart_id) OVER own AND cart_id > min(cart_id) OVER own
            FROM silver_cart_items WINDOW own AS (PARTITION BY user_id)"""
    ).fetchall()
    purchased = defaultdict(set)
    held_out = defaultdict(set)
    recommended = defaultdict(set)
    for user, product, in_catalogue, is_held_out in lines:
        if in_catalogue:
            (held_out if is_held_out else purchased)[user].add(product)
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    for user, product in values(
        models.recommend_products(spark, sample), "user_id", "product_id"
    ):
        recommended[user].add(product)

    hits = baseline_hits = 0
    for user in {row[0] for row in lines}:
        candidates = [
            product for product in by_popularity if product not in purchased[user]
        ]
        assert recommended[user] <= set(candidates) and len(recommended[user]) == len(
            candidates[:10]
        )
        hits += bool(recommended[user] & held_out[user])
        baseline_hits += bool(set(candidates[:10]) & held_out[user])
    assert hits >= 1.1 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(9)
    purchased = {
        user: set(rng.sample(range(40), rng.randint(1, 15))) for user in range(30)
    }
    purchased |= {30: set(range(38)), 31: set(range(40)), 32: set()}
    silver = make_silver(
        spark,
        products=[
            {"product_id": product_id, "category": f"c{product_id % 4}"}
            for product_id in range(45)
        ],
        items=[
            {"cart_id": user, "user_id": user, "product_id": product}
            for user, products in purchased.items()
            for product in (*products, 999)
        ],
    )
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )

    def expected_score(user, product):
        same_category = {other for other in buyer_counts if other % 4 == product % 4}
        category_term = Fraction(
            len(purchased[user] & same_category),
            sum(buyer_counts[other] for other in same_category),
        )
        prior_term = Fraction(recommend.PRIOR, buyer_counts.total())
        return float(
            buyer_counts[product]
            * (category_term + prior_term)
            / (len(purchased[user]) + recommend.PRIOR)
        )

    actual = values(recommend.recommend(silver.items, silver.products, count=3))
    assert all(
        row[3] == pytest.approx(expected_score(row[0], row[2])) for row in actual
    )
    for user, products in purchased.items():
        ranked_scores = sorted(
            (expected_score(user, other) for other in buyer_counts.keys() - products),
            reverse=True,
        )
        assert [row[3] for row in actual if row[0] == user] == pytest.approx(
            ranked_scores[:3]
        )


def test_segments_have_low_inertia_and_assign_users_to_nearest_centroid(spark, sample):
    users = np.array([row[1:] for row in values(models.user_segments(spark, sample))])
    features, labels = np.column_stack([np.log(users[:, :3]), users[:, 3]]), users[
        :, 4
    ].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))

    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.60 * (features**2).sum()


@pytest.mark.parametrize("users", [0, 1, 7])
def test_identical_users_share_one_segment(spark, users):
    items = [
        {"cart_id": user, "user_id": user, "product_id": 1} for user in range(users)
    ]
    segments_df = segments.segment_users(make_silver(spark, items=items).items)
    assert values(segments_df) == [(user, 1, 1.0, 1.0, 0.0, 0) for user in range(users)]


def test_injected_anomalies_that_violate_no_rule_score_highest(spark):
    rng = random.Random(10)
    outliers = {
        0: {"price": 1000},
        1: {"quantity": 500},
        2: {"paid": 0.5},
        3: {"header_paid": 0.5},
    }
    carts, items = [], []
    for cart_id in range(400):
        defaults = {
            "price": 10,
            "quantity": rng.randint(1, 4),
            "paid": 1,
            "header_paid": 1,
        }
        price, quantity, line_paid_ratio, header_paid_ratio = (
            defaults | outliers.get(cart_id, {})
        ).values()
        gross = price * quantity
        carts.append(
            {
                "cart_id": cart_id,
                "total": gross,
                "discounted_total": gross * header_paid_ratio,
            }
        )
        amounts = {
            "line_total": gross,
            "line_discounted_total": gross * line_paid_ratio,
        }
        line = {
            "cart_id": cart_id,
            "product_id": 1,
            "quantity": quantity,
            "unit_price": price,
        }
        items.append(line | amounts | {"discount_percentage": 0})

    silver = make_silver(spark, [{"product_id": 1, "price": 10}], carts, items)
    ranked = values(
        anomalies.compute_anomaly_scores(silver), "score", "cart_id", "main_trait"
    )
    assert {cart_id for _, cart_id, _ in ranked[-4:]} == set(outliers)
    assert (ranked[0][0], ranked[0][2]) == (0, None)


def test_every_sample_cart_gets_one_finite_anomaly_score(spark, sample, duck):
    cart_ids = duck.sql(
        "SELECT cart_id FROM silver_carts UNION SELECT cart_id FROM silver_cart_items"
    )
    scores = values(models.cart_anomaly_scores(spark, sample), "cart_id", "score")
    assert [(cart_id,) for cart_id, _ in scores] == sorted(cart_ids.fetchall())
    assert all(0 <= score < float("inf") for _, score in scores)
