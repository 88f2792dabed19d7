"""Suggest outcomes for dismissal reasons that are missing from the lookup table."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    CountVectorizer,
    NGram,
    Normalizer,
    RegexTokenizer,
    StringIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    col,
    count,
    least,
    levenshtein,
    lit,
    nullif,
    struct,
    transform,
)

from hearthline.functions.enrollment import HOUSED, INACTIVE, INELIGIBLE
from hearthline.functions.names import lowercase_and_remove_spaces
from hearthline.plans.common import collect_code_rows, filter_not_null
from hearthline.sources.tables import InputTables

OUTCOMES = (HOUSED, INACTIVE, INELIGIBLE)
MAX_TYPOS = 2


def suggest_outcomes(extract: DataFrame, reasons: DataFrame) -> DataFrame:
    """Return each unmapped reason with its row count, a suggested outcome and a confidence from 0 to 1.

    A fuzzy match of a mapped reason gets that reason's outcome. Any other text is classified by a
    naive Bayes model trained on character trigrams of the mapped reasons.
    """
    unmapped_reasons = (
        filter_not_null(extract, "dismissal_reason")
        .groupBy("dismissal_reason")
        .agg(count("*").alias("extract_rows"))
        .join(reasons, "dismissal_reason", "left_anti")
    )
    normalized_reason = lowercase_and_remove_spaces(col("dismissal_reason"))
    examples = reasons.filter(col("shelter_outcome").isin(*OUTCOMES)).select(
        "dismissal_reason", "shelter_outcome"
    )
    example_rows = collect_code_rows(
        examples.withColumn("squeezed", normalized_reason), "mapped reasons"
    )
    if not example_rows:
        return unmapped_reasons.withColumns(
            {"suggested_outcome": lit(INACTIVE), "confidence": lit(0.0)}
        )

    classifier = _fit_classifier(examples)
    predicted_outcome = lit(classifier.stages[0].labels)[col("prediction").cast("int")]
    return (
        classifier.transform(unmapped_reasons)
        .withColumn("squeezed", normalized_reason)
        .withColumn("respelling", _closest_spelling(example_rows))
        .select(
            "dismissal_reason",
            "extract_rows",
            coalesce("respelling.outcome", predicted_outcome).alias(
                "suggested_outcome"
            ),
            coalesce(
                "respelling.confidence", array_max(vector_to_array("probability"))
            ).alias("confidence"),
        )
    )


def exit_reason_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an outcome for every unmapped dismissal reason in the shelter extract."""
    tables = InputTables(spark, data_dir)
    return suggest_outcomes(tables.shelter, tables.reasons)


def _fit_classifier(examples: DataFrame) -> PipelineModel:
    stages = [
        StringIndexer(
            inputCol="shelter_outcome", outputCol="label", stringOrderType="alphabetAsc"
        ),
        RegexTokenizer(
            inputCol="dismissal_reason",
            outputCol="letters",
            pattern="(?s).",
            gaps=False,
        ),
        NGram(inputCol="letters", outputCol="trigrams", n=3),
        CountVectorizer(inputCol="trigrams", outputCol="counts"),
        # Normalize the counts to avoid overconfident predictions on long texts.
        Normalizer(inputCol="counts", outputCol="features"),
        NaiveBayes(smoothing=0.1),
    ]
    return Pipeline(stages=stages).fit(examples)


def _closest_spelling(examples: list[Row]) -> Column:
    """Return the best fuzzy match among `examples`, or null if none is within `MAX_TYPOS` edits.

    Matches that differ only in case and spaces rank first, followed by the lowest edit distance.
    """

    def edit_distance(example: Column, name: str) -> Column:
        return coalesce(
            nullif(levenshtein(name, example[name], MAX_TYPOS), lit(-1)),
            lit(MAX_TYPOS + 1),
        )

    def is_fuzzy_match(example: Column) -> Column:
        return (
            least(
                edit_distance(example, "dismissal_reason"),
                edit_distance(example, "squeezed"),
            )
            <= MAX_TYPOS
        )

    def score_match(example: Column) -> Column:
        distance = edit_distance(example, "squeezed")
        length = F.length(example["squeezed"]) + 1
        return struct(
            (distance > 0).alias("differs"),
            edit_distance(example, "dismissal_reason").alias("as_typed"),
            distance.alias("loosely"),
            example["shelter_outcome"].alias("outcome"),
            (length / (length + distance)).alias("confidence"),
        )

    candidates = arrays_zip(
        *(
            lit([row[name] for row in examples]).alias(name)
            for name in examples[0].asDict()
        )
    )
    return array_min(transform(F.filter(candidates, is_fuzzy_match), score_match))
