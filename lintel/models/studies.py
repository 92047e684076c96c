"""Hyperparameter searches that checkpoint their trials, so an interrupted search can resume."""

import hashlib
import threading
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lintel.models import tracking
from lintel.models.estimators import EstimatorTrainer
from lintel.models.linear import LinearTrainer
from lintel.models.scoring import SCORINGS
from lintel.models.search import (
    WAVE_SIZE,
    Budget,
    CrossValidate,
    Deadline,
    RandomSampler,
    search_in_waves,
)
from lintel.models.settings import ModelConfig, Trial
from lintel.models.trees import TreeTrainer
from lintel.sources.sinks import ReleaseStore

Trainer = LinearTrainer | TreeTrainer | EstimatorTrainer


class TrialLog:
    """A folder's ``tuning_trials`` table, which studies of different model types can append to concurrently."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._appending = threading.Lock()

    @classmethod
    def of_open_release(
        cls, trainer: Trainer, output_dir: str, search_config: object
    ) -> "TrialLog":
        """Return the trial log of a job that hasn't published its release yet.

        A rerun reuses the log unless a release has completed since, or the data, scoring or ``search_config`` changed.
        """
        spark = trainer.data.rows.sparkSession
        fold_stats = [
            (fold.n, [f"{mean:.9g}" for mean in fold.means])
            for fold in trainer.folds.values()
        ]
        scoring_id = next(
            (name for name, scorer in SCORINGS.items() if scorer is trainer.scoring),
            id(trainer.scoring),
        )
        fingerprint = repr(
            [
                len(ReleaseStore(spark, output_dir).complete()),
                trainer.data.features,
                fold_stats,
                scoring_id,
                search_config,
            ]
        )
        return cls(
            spark,
            f"{output_dir}/progress/{hashlib.sha256(fingerprint.encode()).hexdigest()[:16]}",
        )

    def resuming(self, study: str, cross_validate: CrossValidate) -> CrossValidate:
        """Wrap ``cross_validate`` to restore recorded trials and append new ones across successive batches."""
        with self._appending:
            recorded, n_done = tracking.load_trials(self._spark, self._folder, study), 0

        def restore_or_run(configs: Sequence[ModelConfig]) -> list[Trial]:
            nonlocal n_done
            numbered = dict(enumerate(configs, start=n_done))
            trials = {
                i: tracking.restore_trial(numbered[i], recorded[i])
                for i in numbered.keys() & recorded.keys()
            }
            pending = [i for i in numbered if i not in trials]
            if new_trials := pending and dict(
                zip(pending, cross_validate([numbered[i] for i in pending]))
            ):
                with self._appending:
                    tracking.record_trials(
                        self._spark, new_trials.items(), self._folder
                    )
                trials |= new_trials
            n_done += len(trials)
            return [trials[i] for i in sorted(trials)]

        return restore_or_run


def search_range(
    trainer: Trainer, sampler: RandomSampler, budget: Budget, trial_log: TrialLog
) -> list[Trial]:
    """Evaluate sampled configs until the budget is exhausted. Fits still running at the deadline are cancelled."""
    deadline = Deadline(
        trainer.data.rows.sparkSession, trainer.cross_validate, budget.seconds
    )
    batches = search_in_waves(
        trial_log.resuming(sampler.model_type, deadline.cross_validate), sampler, budget
    )
    return [trial for batch in batches for trial in batch]


def search_list(
    trainer: Trainer, configs: Sequence[ModelConfig], output_dir: str
) -> list[Trial]:
    """Evaluate all ``configs`` of a model type. Ensembles and custom models are slow, so they checkpoint per batch."""
    if len(configs) <= 1 or not (configs[0].custom or "n_trees" in configs[0].values):
        return trainer.cross_validate(configs)
    trial_log = TrialLog.of_open_release(trainer, output_dir, configs)
    cross_validate = trial_log.resuming(configs[0].model_type, trainer.cross_validate)
    batches = (
        configs[start : start + WAVE_SIZE]
        for start in range(0, len(configs), WAVE_SIZE)
    )
    return [trial for batch in batches for trial in cross_validate(batch)]
