"""A model that predicts the probability that a policy lapses.

Features describe the policyholder, product, policy terms and duration. IDs, arrears, policy status and the
data quality verdict are excluded to prevent target leakage.
"""

from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import Classifier, GBTClassifier, LogisticRegression
from pyspark.ml.feature import (
    Bucketizer,
    FeatureHasher,
    SQLTransformer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from surebook.policy.schema import CATEGORY_COLUMNS
from surebook.sources.workspace import checkpoint

# Input columns required by the model, in addition to policy_duration_years.
INPUT_COLUMNS = [
    *CATEGORY_COLUMNS,
    "age",
    "number_of_dependents",
    "annual_income_gbp",
    "sum_assured_gbp",
    "monthly_premium_gbp",
]

# Numeric features are centred on a typical policy, imputed with 0 when missing, and clipped to this absolute
# value so that a data entry error cannot dominate a score.
_REACH = 3
_NUMERIC_FEATURES = {
    "age_term": "(age - 50D) / 15",
    "age_curve": "pow((age - 50D) / 20, 2)",
    "duration_term": "(policy_duration_years - 10) / 6",
    "dependents_term": "if(number_of_dependents BETWEEN 0 AND 15, (number_of_dependents - 1) / 2, NULL)",
    "income_term": "ln(annual_income_gbp / 40000)",
    "cover_term": "ln(sum_assured_gbp / 200000)",
    "premium_burden": "ln(try_divide(monthly_premium_gbp * 1000, annual_income_gbp))",
}

# Duration is crossed with channel because commission terms affect when policies are replaced.
_CATEGORICAL_FEATURES = {
    **{f"{name}_trait": f"concat_ws('=', '', {name})" for name in CATEGORY_COLUMNS},
    "tenure_trait": "concat_ws('=', '', distribution_channel, floor(policy_duration_years / 2) * 2)",
}

# Every value is hash-encoded, however rare, so high cardinality from dirty data does not increase the model size.
_NUM_HASHED_FEATURES = 2**14
_CODES_PER_FEATURE = 127


def logistic() -> Classifier:
    """Create a lightly regularised logistic regression. Standardisation is off, so rare categories shrink towards 0."""
    return LogisticRegression(regParam=0.0001, standardization=False, tol=1e-3)


def boosted_trees() -> Classifier:
    """Create a gradient-boosted tree classifier."""
    return GBTClassifier(
        maxIter=16,
        maxDepth=3,
        stepSize=1.0,
        minInstancesPerNode=50,
        maxBins=_CODES_PER_FEATURE,
        seed=1,
    )


def encode(df: DataFrame, classifier: Classifier) -> DataFrame:
    """Add the ``features`` column for ``classifier``. Encoding is stateless, so it can be reused across fits."""
    return PipelineModel(_build_feature_stages(classifier)).transform(df)


@dataclass(frozen=True)
class LapseModel:
    """A fitted pipeline that maps a record's input columns to a lapse probability."""

    stages: PipelineModel

    @classmethod
    def fit(
        cls, train_df: DataFrame, classifier: Classifier, encoded: bool = False
    ) -> "LapseModel":
        """Fit a model of ``is_lapsed`` using only ``train_df``. It predicts a constant unless both classes are present.

        If ``encoded`` is set, ``train_df`` must be materialised output of ``encode``, and the model can only score
        encoded rows.
        """
        has_lapses = not train_df.filter("is_lapsed").isEmpty()
        if not has_lapses or train_df.filter("is_lapsed IS NOT TRUE").isEmpty():
            constant_sql = (
                f"SELECT *, {int(has_lapses)}D AS lapse_probability FROM __THIS__"
            )
            return cls(PipelineModel([SQLTransformer(statement=constant_sql)]))
        feature_stages = [] if encoded else _build_feature_stages(classifier)
        features_df = (
            PipelineModel(feature_stages)
            .transform(train_df)
            .selectExpr("features", "double(is_lapsed) AS label")
        )
        return cls(
            PipelineModel(
                [
                    *feature_stages,
                    classifier.fit(features_df if encoded else checkpoint(features_df)),
                ]
            )
        )

    @classmethod
    def load(cls, path: str) -> "LapseModel":
        """Load a saved model from ``path``."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model and its feature stages to ``path``, which must not already exist."""
        self.stages.save(path)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``lapse_probability``. Rows with null or unseen values are scored normally."""
        scored_df = self.stages.transform(df)
        if "lapse_probability" not in scored_df.columns:
            scored_df = scored_df.withColumn(
                "lapse_probability", vector_to_array("probability")[1]
            )
        return scored_df.select(*df.columns, "lapse_probability")


def _build_feature_stages(classifier: Classifier) -> list[Transformer]:
    return (
        _build_tree_stages()
        if classifier.hasParam("maxBins")
        else _build_linear_stages()
    )


def _build_linear_stages() -> list[Transformer]:
    hasher = FeatureHasher(
        inputCols=[*_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES],
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    return [_build_feature_transformer(_CATEGORICAL_FEATURES), hasher]


def _build_tree_stages() -> list[Transformer]:
    """Build the feature stages for tree models, with one hash code per categorical feature.

    The bucketizer marks the codes as categorical, so that a split can use any subset of them.
    """
    code_exprs = {
        f"{name}_code": f"pmod(xxhash64({expr}), {_CODES_PER_FEATURE})"
        for name, expr in _CATEGORICAL_FEATURES.items()
    }
    splits = [list(map(float, range(_CODES_PER_FEATURE + 1)))] * len(code_exprs)
    return [
        _build_feature_transformer(code_exprs),
        Bucketizer(
            inputCols=list(code_exprs),
            outputCols=list(_CATEGORICAL_FEATURES),
            splitsArray=splits,
        ),
        VectorAssembler(
            inputCols=[*_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES], outputCol="features"
        ),
    ]


def _build_feature_transformer(categorical_exprs: dict[str, str]) -> SQLTransformer:
    numeric_exprs = {
        name: f"least(greatest(ifnull(nanvl({expr}, 0), 0), -{_REACH}), {_REACH})"
        for name, expr in _NUMERIC_FEATURES.items()
    }
    columns = ", ".join(
        f"{value} AS {name}"
        for name, value in (numeric_exprs | categorical_exprs).items()
    )
    return SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__")
