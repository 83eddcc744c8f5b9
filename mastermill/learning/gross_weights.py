"""Estimate gross weight as net weight times the median gross-to-net ratio for the packaging.

The model is a lookup table of median ratios. Medians are robust to recorded weights that are off
by a factor, which would bias a least-squares fit.
"""

from pyspark.sql import DataFrame

from mastermill.functions.sql import columns, compute_once
from mastermill.functions.values import kilograms, positive_number
from mastermill.learning.splits import assign_split
from mastermill.model.documents import MATERIAL_KEY
from mastermill.plans.current import get_latest_per_material
from mastermill.sources.scratch import materialize, temporary_folder
from mastermill.sources.store import TableStore

MODEL = "gross_weight_model"
PREDICTIONS = "gross_weight_predictions"
ERROR = "gross_weight_error"

# Rollup columns, coarse to fine. A material uses the finest level with enough examples.
PACKAGING = ("packaging", "package_size")
MIN_EXAMPLES = 3


def estimate_weights(store: TableStore, documents: DataFrame) -> DataFrame:
    """Fit on the training split and predict gross weight for every material with a net weight.

    Training uses only materials with both weights. The model, predictions and test error are
    written in one commit.
    """
    with store.commit("estimate_weights") as commit, temporary_folder(
        store.spark
    ) as temp_dir:
        examples = materialize(build_weight_examples(documents), temp_dir)
        model = commit.replace(MODEL, fit_ratios(examples.filter("split = 'train'")))
        predictions = commit.replace(PREDICTIONS, apply_ratios(model, examples))
        commit.replace(
            ERROR,
            predictions.filter("split = 'test'").selectExpr(
                "count(*) AS test_rows",
                "percentile_approx(abs(predicted_kg - gross_kg) / gross_kg, 0.5) AS median_error",
            ),
        )
    return predictions


def build_weight_examples(documents: DataFrame) -> DataFrame:
    """Return the weights in kilograms, packaging and split for each material with a net weight."""
    fields = {
        "net": "dimensions.weightnet",
        "gross": "dimensions.weightgross",
        "unit": "dimensions.weightunit",
        "packaging": "upper(trim(companydata.packing.packagingcode))",
        "package_size": "upper(trim(companydata.packing.unitofmeasureforprimarypackaging))",
    }
    weight_exprs = {
        f"{name}_kg": kilograms(positive_number(name), "unit")
        for name in ("net", "gross")
    }
    return (
        get_latest_per_material(documents, fields)
        .selectExpr(
            *MATERIAL_KEY,
            *(f"coalesce({c}, '') AS {c}" for c in PACKAGING),
            compute_once(weight_exprs),
        )
        .filter("net_kg IS NOT NULL")
        .selectExpr("*", f"{assign_split('gross_kg', 'materialnumber')} AS split")
    )


def fit_ratios(train_df: DataFrame) -> DataFrame:
    """Compute the median gross-to-net ratio overall (``level`` 0) and per ``PACKAGING`` level."""
    return (
        train_df.rollup(*PACKAGING)
        .agg(
            *columns(
                level=f"{len(PACKAGING)} - bit_count(grouping_id())",
                examples="count(*)",
                ratio="percentile_approx(gross_kg / net_kg, 0.5)",
            )
        )
        .filter(f"level = 0 OR examples >= {MIN_EXAMPLES}")
    )


def apply_ratios(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Add ``predicted_kg`` to the output of ``build_weight_examples``.

    The prediction is null only if the model is empty.
    """
    df = examples.withColumn(
        "ratio", model.filter("level = 0").select("ratio").scalar()
    )
    for level in range(1, len(PACKAGING) + 1):
        join_key = list(PACKAGING[:level])
        level_ratios = model.filter(f"level = {level}").selectExpr(
            *join_key, "ratio AS finer"
        )
        df = df.join(level_ratios, join_key, "left").selectExpr(
            "* EXCEPT (ratio, finer)", "coalesce(finer, ratio) AS ratio"
        )
    return df.selectExpr(
        *MATERIAL_KEY, "net_kg", "gross_kg", "split", "net_kg * ratio AS predicted_kg"
    )
