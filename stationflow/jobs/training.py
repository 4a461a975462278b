"""Jobs for model training, selection and registration."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, sha2, struct, to_json

from stationflow.cluster import map_concurrently, create_local_df, run_concurrently
from stationflow.jobs.audits import in_split
from stationflow.jobs.workspace import Workspace
from stationflow.models import bundle, search
from stationflow.models.search import FULL, Effort, Fitted, Problem
from stationflow.models.training import (
    L2,
    POISSON,
    TWEEDIE,
    FitSettings,
    fit,
    learning_curve,
    measure,
)
from stationflow.models.trees import TreeModel, get_production_models
from stationflow.operators.evaluation import (
    NAIVE,
    VAL_METRICS,
    accuracy,
    model_accuracy,
)
from stationflow.settings import LATER_SPLITS, TARGETS, TEST, validate_choices
from stationflow.sources.journal import Journal

log = logging.getLogger(__name__)

AUTO = "auto"
TUNED = "tuned"
CANDIDATES = (L2, POISSON, TWEEDIE, AUTO, TUNED)

_SEARCHES = {AUTO: search.auto_select, TUNED: search.tune}


def _fit_candidate(
    name: str, problem: Problem, effort: Effort, log_trial: Callable[[dict], None]
) -> Fitted | None:
    if name in _SEARCHES:
        return search.attempt(
            f"the {name} search", _SEARCHES[name], problem, effort, log_trial
        )
    return problem.fit(
        effort.boosting if name == L2 else replace(effort.counts, family=name)
    )


def _build_report_rows(
    problem: Problem, results: Mapping[str, Fitted | None]
) -> list[dict]:
    """Return settings and validation metrics for the historical average and each candidate."""
    baseline_metrics = accuracy(problem.val, [], "hist_avg_demand").first().asDict()
    entries = {NAIVE: (baseline_metrics, None)} | {
        name: (fitted.metrics, asdict(fitted.settings)) if fitted else ({}, None)
        for name, fitted in results.items()
    }
    return [
        {
            "candidate": name,
            "ordinal": ordinal,
            "n_val": problem.n_val,
            "settings": settings,
        }
        | {column: metrics.get(metric) for metric, column in VAL_METRICS.items()}
        for ordinal, (name, (metrics, settings)) in enumerate(entries.items())
    ]


def _write_artifact(
    workspace: Workspace, artifact: bundle.Artifact, target: str, rows: list[dict]
) -> None:
    records = [{"target": target} | row for row in rows]
    df = create_local_df(workspace.spark, records, artifact.schema)
    workspace.bundle(target).table(artifact).write(df.coalesce(1))


def _train_target(
    workspace: Workspace,
    features: DataFrame,
    target: str,
    candidates: Sequence[str],
    effort: Effort,
    eval_on_test: bool,
) -> dict[str, Fitted]:
    spark = workspace.spark
    bundle_dir = workspace.bundle(target).folder
    with search.learning_problem(features, target) as problem:
        needs_val = not _SEARCHES.keys().isdisjoint(candidates)
        if not problem.train.n_rows or (needs_val and not problem.n_val):
            log.warning("%s lacks train or validation rows and gets no model", target)
            _write_artifact(workspace, bundle.MODEL, target, [])
            _write_artifact(workspace, bundle.CANDIDATES, target, [])
            return {}

        def fit_by_name(name: str) -> Fitted | None:
            trials = Journal(spark, f"{bundle_dir}/train/trials/{name}")
            return _fit_candidate(name, problem, effort, trials.append)

        def fit_all(names: Sequence[str]) -> dict[str, Fitted | None]:
            # Each fit caches its own binned copy of the data, so limit concurrency to two.
            return map_concurrently(spark, fit_by_name, names, at_once=2)

        # Searches take longest but mostly use samples, so run them alongside the other fits.
        search_results, fixed_results = run_concurrently(
            spark,
            lambda: fit_all([name for name in candidates if name in _SEARCHES]),
            lambda: fit_all([name for name in candidates if name not in _SEARCHES]),
        )
        results = {name: (fixed_results | search_results)[name] for name in candidates}
        report = _build_report_rows(problem, results)

    fitted = {name: result for name, result in results.items() if result}
    if not fitted:
        raise RuntimeError(f"no candidate could be fitted for {target}")
    best_name = min(fitted, key=lambda name: fitted[name].metrics["rmse"] or 0.0)
    model = fitted[best_name].model
    test_df = features.filter((col("target") == target) & (col("split") == TEST))
    for row in report:
        row["selected"] = row["candidate"] == best_name
        if row["selected"] and eval_on_test:
            test_metrics = measure(model, test_df)
            row |= {"test_rmse": test_metrics["rmse"], "test_r2": test_metrics["r2"]}

    _write_artifact(
        workspace, bundle.MODEL, target, [{"candidate": best_name, **model.record()}]
    )
    _write_artifact(workspace, bundle.CANDIDATES, target, report)
    return fitted


def train_models(
    workspace: Workspace,
    features: DataFrame,
    targets: Sequence[str] = TARGETS,
    candidates: Sequence[str] = CANDIDATES,
    effort: Effort = FULL,
    force: bool = False,
    eval_on_test: bool = True,
) -> dict[str, dict[str, Fitted]]:
    """Fit the candidates for each pending target, and save the best model and a comparison report.

    The candidate with the lowest validation RMSE is selected, with ties broken by candidate order.
    Only that model is evaluated on the test split, and only if ``eval_on_test`` is set.
    Returns the fit results keyed by target and candidate.
    """
    candidates = validate_choices("candidate", candidates, CANDIDATES)
    return map_concurrently(
        workspace.spark,
        lambda target: _train_target(
            workspace, features, target, candidates, effort, eval_on_test
        ),
        workspace.unfinished(bundle.CANDIDATES, targets, force),
    )


def train_with_learning_curve(
    workspace: Workspace, features: DataFrame, settings: FitSettings
) -> DataFrame:
    """Fit and save one model per target, and return its error metrics per boosting round."""

    def fit_target(target: str) -> TreeModel | None:
        with search.learning_problem(features, target) as problem:
            if not (problem.train.n_rows and problem.n_val):
                return None
            model = fit(problem.train, settings)
        _write_artifact(
            workspace,
            bundle.MODEL,
            target,
            [{"candidate": settings.family, **model.record()}],
        )
        return model

    models = map_concurrently(workspace.spark, fit_target, TARGETS)
    fitted = {target: model for target, model in models.items() if model}
    return learning_curve(features, fitted, settings.n_rounds)


def import_saved_models(workspace: Workspace, saved_models: DataFrame) -> None:
    """Copy production models from earlier runs into this run's bundles instead of training."""
    workspace.save(bundle.MODEL, get_production_models(saved_models))


def _load_lookups(
    workspace: Workspace, target: str
) -> dict[bundle.Artifact, DataFrame]:
    """Load the run's encoder and serving baselines, skipping any that are missing."""
    run_bundle = workspace.bundle(target)
    artifacts = (bundle.ENCODER, bundle.BASELINES)
    return {a: run_bundle.read(a) for a in artifacts if run_bundle.table(a).exists()}


def register_run(workspace: Workspace, targets: Sequence[str] = TARGETS) -> None:
    """Register this run's models and promote them to production. Only new models add a version."""
    registry = workspace.registry
    for target in targets:
        model = workspace.load(bundle.MODEL, [target])
        digest = model.select(sha2(to_json(struct("*")), 256)).first()[0]
        source = f"run {workspace.run_id}: {digest}"
        lookups = _load_lookups(workspace, target)
        registry.promote(
            target, version := registry.register(target, model, source, lookups)
        )
        registration = registry.versions(target).filter(col("version") == version)
        workspace.save(bundle.REGISTRATION, registration, [target])


def register_saved_models(workspace: Workspace, saved_models: DataFrame) -> None:
    """Register saved models in id order with the run's lookups, skipping any already registered."""

    def register_target(target: str) -> None:
        target_models = saved_models.filter(col("target") == target)
        lookups = _load_lookups(workspace, target)
        for (model_id,) in (
            target_models.select("model_id").sort("model_id").toLocalIterator()
        ):
            model = target_models.filter(col("model_id") == model_id)
            workspace.registry.register(
                target, model, f"saved model {model_id}", lookups
            )

    map_concurrently(workspace.spark, register_target, TARGETS)


def _load_all_versions(
    workspace: Workspace,
) -> tuple[DataFrame, dict[tuple[str, int], bundle.Bundle]]:
    registry = workspace.registry
    keys = [
        (target, version) for target in TARGETS for version in registry.numbers(target)
    ]
    versions = reduce(DataFrame.unionByName, map(registry.versions, TARGETS))
    return versions, {key: registry.bundle(*key) for key in keys}


def evaluate_versions(workspace: Workspace, features: DataFrame) -> None:
    """Compute and save validation and test metrics for registered versions that have none."""
    versions, bundles = _load_all_versions(workspace)
    reports = {f"{t} {v}": b.table(bundle.ACCURACY) for (t, v), b in bundles.items()}
    if not (pending := [key for key, report in reports.items() if not report.exists()]):
        return
    key = concat_ws(" ", "target", "version")
    is_holdout = col("split").isin(*LATER_SPLITS)
    metrics = model_accuracy(
        features.filter(is_holdout), versions.filter(key.isin(pending)), "version"
    )

    def write_report(report_key: str) -> None:
        reports[report_key].write(metrics.filter(key == report_key))

    map_concurrently(workspace.spark, write_report, pending)


def build_version_report(workspace: Workspace) -> DataFrame:
    """Return every registered version with its alias and saved metrics, without rescoring."""
    versions, bundles = _load_all_versions(workspace)
    reports = [
        version_bundle.read(bundle.ACCURACY, optional=True).withColumn(
            "version", lit(version)
        )
        for (_, version), version_bundle in bundles.items()
    ]
    empty_df = create_local_df(
        workspace.spark, [], f"{bundle.ACCURACY.schema}, version int"
    )
    agg_exprs = []
    for split in LATER_SPLITS:
        agg_exprs.append(
            coalesce(in_split(split, "n_rows"), lit(0)).alias(f"n_{split}")
        )
        agg_exprs += [
            in_split(split, name).alias(f"{split}_{name}") for name in VAL_METRICS
        ]
    return (
        versions.join(
            reduce(DataFrame.unionByName, reports, empty_df),
            ["target", "version"],
            "left",
        )
        .groupBy("model_id", "target", "model_name", "version", "alias", "candidate")
        .agg(*agg_exprs)
    )
