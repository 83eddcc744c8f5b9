"""Predict the material group from the product hierarchy and related attributes."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from mastermill.functions.sql import literal
from mastermill.functions.values import empty_to_null
from mastermill.learning.splits import assign_split
from mastermill.model.documents import MATERIAL_KEY
from mastermill.sources.store import TableStore

MODEL = "material_group_model"
PREDICTIONS = "material_group_predictions"
ACCURACY = "material_group_accuracy"

INPUTS = (
    "producthierarchylevel1",
    "producthierarchylevel2",
    "producthierarchylevel3",
    "producthierarchylevel3text",
    "producthierarchylevel4",
    "productgroup",
    "globalcluster",
    "brandcode",
    "businessgroup",
    "lineofbusiness",
)

# Feature hashing keeps the model size independent of input cardinality.
HASH_BUCKETS = 1 << 14
SMOOTHING = 0.01

_ACCURACY_EXPR = "avg(int(predicted_group = known_group))"


def predict_groups(store: TableStore, materials: DataFrame) -> DataFrame:
    """Fit on the training split of labelled materials and predict a group for every material.

    The model, predictions and test accuracy are written in one commit.
    """
    examples = build_group_examples(materials)
    train_df = examples.filter("split = 'train'")
    with store.commit("predict_groups") as commit:
        if train_df.isEmpty():
            scored_df = examples.selectExpr(
                "* EXCEPT (tokens)",
                "string(NULL) AS predicted_group",
                "double(NULL) AS confidence",
            )
        else:
            model = fit_group_classifier(train_df)
            model.save(commit.reserve_folder(MODEL))
            scored_df = apply_group_classifier(model, examples)
        predictions = commit.replace(PREDICTIONS, scored_df)
        commit.replace(
            ACCURACY,
            predictions.filter("split = 'test'").selectExpr(
                "count(*) AS test_rows", f"{_ACCURACY_EXPR} AS accuracy"
            ),
        )
    return predictions


def build_group_examples(materials: DataFrame) -> DataFrame:
    """Return each material's known group, split and features as ``column=value`` tokens."""
    token_exprs = ", ".join(
        f"concat({literal(f'{c}=')}, {empty_to_null(c)})" for c in INPUTS
    )
    label_expr = empty_to_null("materialgroup")
    return materials.selectExpr(
        *MATERIAL_KEY,
        f"{label_expr} AS known_group",
        f"{assign_split(label_expr, 'materialnumber')} AS split",
        f"array_compact(array({token_exprs})) AS tokens",
    )


def fit_group_classifier(train_df: DataFrame) -> PipelineModel:
    """Fit a naive Bayes classifier, which trains in a single pass and is robust to label noise.

    The features are correlated, so the predicted probabilities are highly overconfident. To scale
    them down, the model also outputs its training accuracy as ``reliability``.
    """
    label_indexer = StringIndexer(inputCol="known_group", outputCol="label").fit(
        train_df
    )
    stages = [
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=HASH_BUCKETS),
        NaiveBayes(smoothing=SMOOTHING),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_group",
            labels=label_indexer.labels,
        ),
    ]
    classifier = Pipeline(stages=stages).fit(label_indexer.transform(train_df))
    (train_accuracy,) = (
        classifier.transform(train_df).selectExpr(_ACCURACY_EXPR).first()
    )
    reliability_stage = SQLTransformer(
        statement=f"SELECT *, {train_accuracy}D AS reliability FROM __THIS__"
    )
    return PipelineModel([*classifier.stages, reliability_stage])


def apply_group_classifier(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add ``predicted_group`` and ``confidence`` to the output of ``build_group_examples``."""
    confidence_expr = "array_max(chances) * reliability AS confidence"
    return (
        model.transform(examples)
        .withColumn("chances", vector_to_array("probability"))
        .selectExpr(
            *MATERIAL_KEY, "known_group", "split", "predicted_group", confidence_expr
        )
    )
