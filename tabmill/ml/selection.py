"""Model selection from a DataFrame with one ``model_name`` and ``accuracy`` per candidate and group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmill.functions.expressions import Names, cols
from tabmill.operators.filters import dedup_keep_first

TOLERANCE = 0.01


def select_best_model(scores_df: DataFrame, by: Names = ()) -> DataFrame:
    """Return the row with the highest accuracy in each group, along with the number of ``candidates``.

    Ties are broken by ``model_rank``, then ``model_name``, both ascending.
    """
    order_by = [-F.col("accuracy"), "model_rank", "model_name"]
    candidate_count = F.count("*").cast("int").alias("candidates")
    best_df = dedup_keep_first(
        scores_df.filter(F.col("accuracy").isNotNull()), by, order_by, [candidate_count]
    )
    return best_df.filter(F.col("candidates") > 0)


def champion_challenger(
    scores_df: DataFrame,
    champion: str,
    challengers: Sequence[str],
    by: Names = (),
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return one ``<model>_accuracy`` column per model and a ``decision`` column naming the selected model.

    The champion is retained only if it beats the best challenger by more than ``tolerance``, or if no
    challenger has a score. Ties between challengers go to the one listed last.
    """
    model_name = F.col("model_name")
    accuracy = F.col("accuracy")
    models = [champion, *challengers]
    accuracies = {
        model: F.max(F.when(model_name == model, accuracy)) for model in models
    }
    sort_key = F.struct(
        accuracy, F.array_position(F.lit(list(challengers)), model_name), model_name
    )
    best_challenger = F.max(
        F.when(model_name.isin(*challengers) & accuracy.isNotNull(), sort_key)
    )
    keep_champion = best_challenger.isNull() | (
        best_challenger["accuracy"] - accuracies[champion] < -tolerance
    )
    return (
        scores_df.filter(model_name.isin(models))
        .groupBy(*cols(by))
        .agg(
            *[value.alias(f"{model}_accuracy") for model, value in accuracies.items()],
            F.when(keep_champion, champion)
            .otherwise(best_challenger["model_name"])
            .alias("decision"),
        )
    )
