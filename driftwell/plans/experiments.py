"""Experiments that evaluate the drift monitor and its models without logging runs or registering models."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from driftwell.functions.cleaning import all_finite
from driftwell.operators import perturb
from driftwell.operators.augment import augment, plan_balance
from driftwell.operators.classifier import Classifier, Forest, Scores
from driftwell.operators.drift.detectors import apply_detectors, vote
from driftwell.operators.drift.shared_baseline import compute_group_measures
from driftwell.operators.drift.values import Wanted
from driftwell.operators.evaluation import area_under_roc, overall_scores
from driftwell.operators.prepare import (
    union_all,
    union_with_source,
    filter_usable_rows,
    with_capture_week,
)
from driftwell.operators.sampling import (
    build_adaptation_set,
    sample_exact,
    stratified_split,
)
from driftwell.plans.detection import accuracy_change
from driftwell.plans.settings import DEFAULT_SETTINGS, Settings
from driftwell.session import create_local_dataframe, materialize, run_concurrently

GAIN_PERCENTS = (50, 80, 95, 100, 105, 120, 160)

# The domain classifier only needs to rank rows to distinguish two datasets, so a small forest is enough.
DOMAIN_FOREST = Forest(trees=20, max_depth=7, features_per_split="all")

SCORE_COLUMNS = "evaluation_samples long, accuracy double, f1_weighted double"


def _train(rows: DataFrame, settings: Settings) -> Classifier:
    return Classifier.train(rows, settings.forest, settings.features, settings.label)


def _compute_drift_votes(
    baseline: DataFrame, compared_df: DataFrame, by: Sequence[str], settings: Settings
) -> DataFrame:
    thresholds = settings.limits
    required_measures = Wanted.for_vote(settings.limits.distance, settings.bins)
    measures_df = compute_group_measures(
        baseline,
        compared_df,
        by,
        settings.features,
        [settings.label],
        required_measures,
    )
    return vote(apply_detectors(measures_df, thresholds), by, thresholds)


def _compare_training_sets(
    training_sets: Mapping[str, DataFrame], holdout_df: DataFrame, settings: Settings
) -> dict[str, tuple[int, Scores]]:
    """Train one model per training set and return each model's training size and scores on a shared holdout set."""

    def train_and_evaluate(rows: DataFrame) -> tuple[int, Scores]:
        model = _train(rows, settings)
        return model.training_samples, model.evaluate(holdout_df, settings.label)

    results = run_concurrently(
        holdout_df.sparkSession,
        [partial(train_and_evaluate, df) for df in training_sets.values()],
    )
    return dict(zip(training_sets, results))


def compare_on_holdout(
    baseline: DataFrame, current: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the baseline and retrained models on the current rows held out from training."""
    features = settings.features
    label = settings.label
    fraction = settings.adaptation_fraction
    adaptation_df = build_adaptation_set(
        baseline, current, [settings.key], fraction, features, label, settings.seed
    )
    training_sets = {
        "baseline": baseline,
        "retrained": adaptation_df.filter("in_training"),
    }
    results = _compare_training_sets(
        training_sets, adaptation_df.filter("NOT in_training"), settings
    )
    _, baseline_scores = results["baseline"]
    return create_local_dataframe(
        baseline.sparkSession,
        [
            (role, n_rows, *scores, accuracy_change(baseline_scores, scores))
            for role, (n_rows, scores) in results.items()
        ],
        f"model_role string, training_samples long, {SCORE_COLUMNS}, accuracy_gain double",
    )


def augmentation_benefit(
    df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare models trained with and without augmentation on real rows held out before augmenting."""
    features = settings.features
    label = settings.label
    key = settings.key
    # Counting and splitting the classes takes four scans, so materialize to avoid repeating the label cleaning.
    balance_plan = plan_balance(
        materialize(df.select(key, label, *features)), features, label
    )
    split_df = stratified_split(
        balance_plan.rows,
        [key],
        label=label,
        seed=settings.seed,
        n_rows=balance_plan.n_rows,
    )
    split_df = materialize(split_df.select(*balance_plan.rows.columns, "split"))
    original_df = split_df.filter("split = 'baseline'")
    augmented_df = augment(
        plan_balance(original_df, features, label), key, seed=settings.seed
    )
    # Training scans its input several times, and regenerating the jitter costs far more than reading materialized rows.
    training_sets = {
        "original": original_df,
        "augmented": materialize(augmented_df.select(*features, label)),
    }
    results = _compare_training_sets(
        training_sets, split_df.filter("split = 'clean'"), settings
    )
    return create_local_dataframe(
        df.sparkSession,
        [(name, n_rows, *scores) for name, (n_rows, scores) in results.items()],
        f"training_set string, training_samples long, {SCORE_COLUMNS}",
    )


def stress_test_model(
    model: Classifier, clean: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a model's scores and accuracy loss under each standard perturbation of the clean readings."""
    key, seed = settings.key, settings.seed
    perturbations = {
        "covariates": partial(perturb.shift_covariates, clean, [key], seed=seed),
        "class_mix": partial(perturb.shift_class_mix, clean, key, seed=seed),
        "outliers": partial(perturb.inject_outliers, clean, [key], seed=seed),
        "all": partial(perturb.perturb_table, clean, key, seed),
    }
    # Run concurrently: exact sampling is a sequence of short jobs that would otherwise leave most executors idle.
    perturbed_dfs = run_concurrently(clean.sparkSession, list(perturbations.values()))
    scenarios = {"none": clean, **dict(zip(perturbations, perturbed_dfs))}
    confusion_df = model.confusion(
        union_with_source(scenarios, "scenario"), settings.label, ["scenario"]
    )
    results = dict.fromkeys(scenarios, (0, Scores(0, None, None)))
    for row in overall_scores(confusion_df, ["scenario"]).collect():
        results[row.scenario] = (
            row.n_predictions,
            Scores(row.n_judged, row.accuracy, row.f1_weighted),
        )
    _, clean_scores = results["none"]
    return create_local_dataframe(
        clean.sparkSession,
        [
            (name, n_rows, *scores, accuracy_change(scores, clean_scores))
            for name, (n_rows, scores) in results.items()
        ],
        f"scenario string, n_rows long, {SCORE_COLUMNS}, accuracy_loss double",
    )


def sensitivity_sweep(
    baseline: DataFrame,
    clean: DataFrame,
    gain_percents: Sequence[int] = GAIN_PERCENTS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the drift vote for each ``gain_percent``, scaling all features of the clean readings by that gain."""
    # An all-null row affects no measure and ensures that every gain is reported even if the input is empty.
    padded_df = union_all([clean, clean.sparkSession.range(0, 1, 1, 1).select()])
    exploded_df = padded_df.withColumn(
        "gain_percent", explode(lit(list(gain_percents)))
    )
    scaled_df = exploded_df.withColumns(
        {f: col(f) * (col("gain_percent") / 100) for f in settings.features}
    )
    return _compute_drift_votes(baseline, scaled_df, ["gain_percent"], settings).drop(
        "compared_rows"
    )


def classifier_drift_test(
    baseline: DataFrame,
    tables: Mapping[str, DataFrame],
    settings: Settings = DEFAULT_SETTINGS,
    forest: Forest = DOMAIN_FOREST,
) -> DataFrame:
    """Train a domain classifier to distinguish each table from the baseline and return its holdout ``auc``.

    The AUC is near 0.5 without drift, and rises even if only the relationship between features has changed.
    """
    features, key = settings.features, settings.key

    def compute_domain_auc(name: str, df: DataFrame) -> tuple:
        domains = {
            "baseline": baseline.select(key, *features),
            "production": df.select(key, *features),
        }
        finite_df = union_with_source(domains, "side").filter(all_finite(features))
        split_df = materialize(
            stratified_split(finite_df, ["side", key], label="side", seed=settings.seed)
        )
        train_df = split_df.filter("split = 'baseline'")
        holdout_df = split_df.filter("split = 'clean'")
        if train_df.select("side").distinct().count() < len(domains):
            return name, train_df.count(), holdout_df.count(), None
        model = Classifier.train(train_df, forest, features, "side")
        scored_df = model.score(holdout_df).selectExpr(
            "side = 'production' AS positive", "probabilities[1] AS score"
        )
        n_rows, auc = area_under_roc(
            materialize(scored_df), "score", "positive"
        ).first()
        return name, model.training_samples, n_rows, auc

    results = run_concurrently(
        baseline.sparkSession,
        [partial(compute_domain_auc, *item) for item in tables.items()],
    )
    schema = (
        "dataset string, training_samples long, evaluation_samples long, auc double"
    )
    return create_local_dataframe(baseline.sparkSession, results, schema)


def walk_forward(
    baseline: DataFrame,
    current: DataFrame,
    model_path: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backtest weekly retraining: score each week with the active model and expand the training set on drift.

    Drift votes do not depend on any model, so they are computed up front. This determines every training set and
    lets the models train concurrently. The model that is active after the last vote is saved to ``model_path``.
    """
    features = settings.features
    label = settings.label
    group_cols = ["week_start"]
    weekly_df = with_capture_week(current)
    retrain_by_week = dict(
        sorted(
            _compute_drift_votes(baseline, weekly_df, group_cols, settings)
            .select("week_start", "retrain")
            .collect()
        )
    )
    usable_df = filter_usable_rows(weekly_df, features, label).select(
        "week_start", settings.key, *features, label
    )
    flagged_df = sample_exact(
        usable_df,
        [settings.key],
        settings.adaptation_fraction,
        group_cols,
        settings.seed,
        "adapt",
    )
    # Every model scans the samples several times, so materialize them to avoid resampling.
    samples_df = materialize(
        flagged_df.filter("selected").select(*group_cols, *features, label)
    )

    retrain_weeks = [
        week for week, should_retrain in retrain_by_week.items() if should_retrain
    ]
    last_model_no = len(retrain_weeks) + 1
    model_no_by_week = {
        week: 1 + sum(retrain_week < week for retrain_week in retrain_weeks)
        for week in retrain_by_week
    }

    def backtest_model(model_no: int) -> list[tuple]:
        prior_samples_df = samples_df.filter(
            col("week_start").isin(retrain_weeks[: model_no - 1])
        )
        model = _train(
            union_all(
                df.select(*features, label) for df in (baseline, prior_samples_df)
            ),
            settings,
        )
        if model_no == last_model_no:
            model.save(baseline.sparkSession, model_path)
        active_weeks = [
            week for week in retrain_by_week if model_no_by_week[week] == model_no
        ]
        confusion_df = model.confusion(
            usable_df.filter(col("week_start").isin(active_weeks)), label, group_cols
        )
        accuracy_df = confusion_df.groupBy(group_cols).agg(
            F.sum("n"), expr("sum(IF(truth = answer, n, 0)) / sum(n)")
        )
        scores = {
            week: (n_rows, accuracy) for week, n_rows, accuracy in accuracy_df.collect()
        }
        return [
            (
                w,
                model_no,
                model.training_samples,
                *scores.get(w, (0, None)),
                retrain_by_week[w],
            )
            for w in active_weeks
        ]

    results = run_concurrently(
        baseline.sparkSession,
        [partial(backtest_model, n) for n in range(1, last_model_no + 1)],
    )
    return create_local_dataframe(
        baseline.sparkSession,
        [row for model_rows in results for row in model_rows],
        "week_start date, model_no int, training_samples long, evaluation_samples long, "
        "accuracy double, retrain boolean",
    )
