"""Spark ML pipeline stages for the tree model, from daily rows to predictions.

A fitted ``PipelineModel`` contains its category dictionary and trees, and supports standard Spark
ML persistence. Stage parameters mirror the fields of :class:`TrainingScope` and
:class:`BoostingSettings`, so they can be tuned with a parameter grid.
"""

import posixpath
from dataclasses import asdict, fields

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.models.boosting import DEFAULT_BOOSTING, BoostingSettings, boost
from stockwright.models.examples import prepare_examples
from stockwright.models.tree_expressions import compiled_prediction
from stockwright.models.tree_model import TreeModel
from stockwright.models.trees import trees_from_table, trees_to_table
from stockwright.operators import model_rows
from stockwright.operators.features import add_features
from stockwright.operators.model_rows import (
    DEFAULT_SCOPE,
    UNSEEN_CATEGORY_CODE,
    TrainingScope,
)
from stockwright.operators.splits import split_by_date
from stockwright.sources.scratch import materialize


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base stage that declares a ``Param`` for each field of the dataclasses in ``defaults``."""

    defaults: tuple = ()

    def __init__(self, **kwargs):
        super().__init__()
        for config in self.defaults:
            for name, default in asdict(config).items():
                setattr(self, name, Param(self, name, f"See {type(config).__name__}."))
                self._params = None
                self._setDefault(**{name: default})
        self._set(**kwargs)

    def _grouped(self, config_cls: type):
        return config_cls(
            **{
                field.name: self.getOrDefault(field.name)
                for field in fields(config_cls)
            }
        )


class _FittedStage(_Stage, Model):
    """Base model that saves its fitted state, ``table``, as Parquet alongside its parameters."""

    def __init__(self, table: DataFrame | None = None, **kwargs):
        super().__init__(**kwargs)
        self.table = table

    def write(self) -> "_TableWriter":
        return _TableWriter(self)

    @classmethod
    def read(cls) -> "_TableReader":
        return _TableReader(cls)


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(posixpath.join(path, "data"))


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> _FittedStage:
        stage = super().load(path)
        stage.table = self.sparkSession.read.parquet(posixpath.join(path, "data"))
        return stage


class CategoryEncoder(_Stage, Estimator):
    """Builds the category dictionary for a training scope."""

    defaults = (DEFAULT_SCOPE,)

    def _fit(self, dataset: DataFrame) -> "CategoryEncoderModel":
        index_df = model_rows.build_training_category_index(
            dataset, self._grouped(TrainingScope)
        )
        return CategoryEncoderModel(materialize(index_df))


class CategoryEncoderModel(_FittedStage):
    """Adds ``category_code``, which is -1 for unseen categories."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return model_rows.encode(dataset, self.table)


class SeriesFeatures(_Stage, Transformer):
    """Adds calendar features, lags and rolling means without dropping rows."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return add_features(dataset)


class BoostedDemand(_Stage, Estimator):
    """Trains on the first 80% of known categories' in-scope days; early-stops on the rest."""

    defaults = (DEFAULT_SCOPE, DEFAULT_BOOSTING)

    def _fit(self, dataset: DataFrame) -> "BoostedDemandModel":
        scope = self._grouped(TrainingScope)
        settings = self._grouped(BoostingSettings)
        scoped_df = dataset.filter(
            (F.col("category_code") != UNSEEN_CATEGORY_CODE) & scope.keeps_day()
        )
        # Recompute the features, since in training they must exclude out-of-scope days.
        features_df = materialize(
            model_rows.drop_incomplete_rows(add_features(scoped_df), scope.features)
        )
        examples = prepare_examples(
            split_by_date(features_df), scope.features, settings.max_bins
        )
        trees_df = trees_to_table(dataset.sparkSession, boost(examples, settings).trees)
        return BoostedDemandModel(trees_df.coalesce(1))


class BoostedDemandModel(_FittedStage):
    """Adds ``prediction``, dropping days without enough history. Fills missing rates with 0."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scorable_df = model_rows.fill_missing_rates(dataset).dropna(
            subset=model_rows.FEATURES
        )
        prediction = compiled_prediction(
            trees_from_table(self.table), model_rows.FEATURES
        )
        return scorable_df.withColumn("prediction", prediction)


def demand_pipeline(
    scope: TrainingScope = DEFAULT_SCOPE, settings: BoostingSettings = DEFAULT_BOOSTING
) -> Pipeline:
    """Build the pipeline that fits the tree model on daily demand."""
    booster = BoostedDemand(**asdict(scope), **asdict(settings))
    return Pipeline(
        stages=[CategoryEncoder(**asdict(scope)), SeriesFeatures(), booster]
    )


def as_pipeline(model: TreeModel) -> PipelineModel:
    """Convert a tree model to the equivalent of a fitted :func:`demand_pipeline`."""
    trees_df = trees_to_table(model.dictionary.sparkSession, model.trees).coalesce(1)
    encoder = CategoryEncoderModel(model.dictionary)
    return PipelineModel([encoder, SeriesFeatures(), BoostedDemandModel(trees_df)])


def as_tree_model(pipeline: PipelineModel) -> TreeModel:
    """Convert a fitted pipeline to the tree model used by the forecast and explanation jobs."""
    encoder, *_, booster = pipeline.stages
    return TreeModel(trees_from_table(booster.table), encoder.table)
