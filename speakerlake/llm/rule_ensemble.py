"""An interpretable quality classifier built from a few weighted rules over text statistics.

Each decision path in a shallow random forest is a candidate rule. Lasso regression selects the
useful ones, and the resulting model compiles to a single SQL expression (Friedman and Popescu,
"Predictive learning via rule ensembles", 2008).
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speakerlake.llm import statistics
from speakerlake.llm.labels import sample_labeled_documents
from speakerlake.llm.statistics import STATISTICS
from speakerlake.llm.tasks import convert, sanitize_text
from speakerlake.scratch import checkpoint_and_observe

MAX_TRAINING_DOCUMENTS = 20_000

_EXAMPLES_PER_TASK = 5_000
_SPLIT_CONDITION_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of conditions `(statistic, "<=" or ">", threshold)`."""

    conditions: tuple[tuple[str, str, float], ...]

    def sql(self) -> str:
        return " AND ".join(
            f"{name} {op} {value!r}D" for name, op, value in self.conditions
        )


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def sql(self) -> str:
        """Return a SQL expression for the probability of good quality over `STATISTICS` columns."""
        terms = [
            f"if({rule.sql()}, {weight!r}D, 0D)"
            for rule, weight in self.weights.items()
        ]
        return (
            f"1 / (1 + exp(-({_balanced_sum_sql([f'{self.intercept!r}D', *terms])})))"
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the columns `score` (0 to 1) and `predicted` (1 if `score >= 0.5`) to `docs`.

        Only the text is used, and null texts are scored as empty. All rows are preserved and no
        shuffle is needed. Existing `score` and `predicted` columns are overwritten.
        """
        row = F.col("row").withField("score", F.col("score"))
        row = row.withField("predicted", F.expr("int(score >= 0.5)"))
        return self._scored_rows(docs).select(row.alias("row")).select("row.*")

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Return the rows predicted to be good quality, unchanged."""
        return self._scored_rows(docs).where("score >= 0.5").select("row.*")

    def _scored_rows(self, docs: DataFrame) -> DataFrame:
        with_stats = docs.selectExpr("struct(*) AS row").withColumn(
            "s", text_statistics("row.text")
        )
        return with_stats.select("row", "s.*").select(
            "row", F.expr(self.sql()).alias("score")
        )


def text_statistics(text: Column | str) -> Column:
    """Return a struct column with the `STATISTICS` of each text."""

    def compute_stats(texts: pa.Array) -> pa.Array:
        stats = statistics.compute_statistics(statistics.count(texts))
        return pa.StructArray.from_arrays(list(stats.T.copy()), STATISTICS)

    return convert(
        compute_stats,
        ", ".join(f"{name} double" for name in STATISTICS),
        sanitize_text(text),
    )


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    n_trees: int = 24,
    max_conditions: int = 3,
    l1_penalty: float = 0.002,
) -> RuleEnsemble:
    """Train a rule ensemble on up to `max_documents` documents with `labels` `(doc_id, quality)`.

    A larger `l1_penalty` yields fewer rules. If either class is missing, the model has no rules and
    scores every text with the smoothed fraction of good examples (0.5 if there are no examples).
    """
    sample = sample_labeled_documents(docs, labels, max_documents)
    with_stats = sample.select("doc_id", "quality", text_statistics("text").alias("s"))
    # Fixed partitioning and row order make the forest's sampling, and thus the rules, reproducible.
    examples, class_counts = checkpoint_and_observe(
        with_stats.repartition(math.ceil(max_documents / _EXAMPLES_PER_TASK), "doc_id")
        .sortWithinPartitions("doc_id", "s")
        .selectExpr("double(quality) AS label", "s.*"),
        good="count_if(label = 1)",
        bad="count_if(label = 0)",
    )
    prior = RuleEnsemble(
        math.log((class_counts["good"] + 1) / (class_counts["bad"] + 1)), {}
    )
    if not class_counts["good"] or not class_counts["bad"]:
        return prior
    examples = examples.coalesce(
        math.ceil((class_counts["good"] + class_counts["bad"]) / _EXAMPLES_PER_TASK)
    )

    forest = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_conditions, maxBins=256, seed=0
    )
    rules = extract_rules(
        forest.fit(_with_features(examples, STATISTICS)).toDebugString
    )
    if not rules:
        return prior
    rules = _deduplicate_rules(examples, rules)
    lasso = LogisticRegression(
        elasticNetParam=1.0, regParam=l1_penalty, maxIter=60, tol=1e-5
    )
    lasso_model = lasso.fit(
        _with_features(examples, [f"double({rule.sql()})" for rule in rules])
    )
    weights = zip(rules, lasso_model.coefficients.toArray().tolist())
    return RuleEnsemble(
        lasso_model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def extract_rules(debug_string: str) -> list[Rule]:
    """Parse an MLlib forest's `toDebugString` into one rule per distinct root-to-node path."""
    rules, path = set(), []
    for indent, feature, op, threshold in _SPLIT_CONDITION_PATTERN.findall(
        debug_string
    ):
        path = [split for split in path if split[0] < len(indent)]
        path.append((len(indent), (STATISTICS[int(feature)], op), float(threshold)))
        # For splits with the same feature and operator, keep the deepest, as its bound is tightest.
        bounds = {feature_op: value for _, feature_op, value in path}
        rules.add(
            Rule(
                tuple(
                    sorted((*feature_op, value) for feature_op, value in bounds.items())
                )
            )
        )
    return sorted(rules)


def _deduplicate_rules(examples: DataFrame, rules: list[Rule]) -> list[Rule]:
    """Keep the shortest of any rules that match the same examples, as lasso would keep them all."""
    rules = sorted(rules, key=lambda rule: len(rule.conditions))
    rule_matches = examples.selectExpr(
        "hash(*) AS example",
        f"posexplode(array({', '.join(rule.sql() for rule in rules)})) AS (rule, holds)",
    )
    support_hashes = (
        rule_matches.where("holds")
        .groupBy("rule")
        .agg(F.sum("example").alias("support"))
    )
    selected_rows = (
        support_hashes.groupBy("support").agg(F.min("rule").alias("rule")).collect()
    )
    return sorted(rules[row.rule] for row in selected_rows)


def _with_features(examples: DataFrame, feature_exprs: Sequence[str]) -> DataFrame:
    features = array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    return examples.select("label", features.alias("features"))


def _balanced_sum_sql(terms: list[str]) -> str:
    """Build a balanced SQL sum; chaining hundreds of terms nests too deep for Spark's analyzer."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )
