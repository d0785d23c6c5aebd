"""Segment assignment using ordered business rules on the three RFM scores."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.schema import SCORE_COLUMNS
from patronage.support.joins import lookup
from patronage.support.scratch import materialize
from patronage.support.small import create_small_df


@dataclass(frozen=True)
class Rule:
    """A segment label with inclusive score bounds. A bound of None means unbounded."""

    rule_id: int
    segment: str
    r_min: int | None = None
    r_max: int | None = None
    f_min: int | None = None
    f_max: int | None = None
    m_min: int | None = None
    m_max: int | None = None

    def matches(self, prefix: str = "") -> Column:
        """Return a predicate that checks the score columns prefixed with `prefix` against the rule."""
        lower_bounds = zip(SCORE_COLUMNS, (self.r_min, self.f_min, self.m_min))
        upper_bounds = zip(SCORE_COLUMNS, (self.r_max, self.f_max, self.m_max))
        conditions = [
            F.col(prefix + score) >= bound
            for score, bound in lower_bounds
            if bound is not None
        ]
        conditions += [
            F.col(prefix + score) <= bound
            for score, bound in upper_bounds
            if bound is not None
        ]
        return reduce(and_, conditions) if conditions else F.lit(True)


# Default rules for scores from 1 to 5, in evaluation order.
DEFAULT_RULES = (
    Rule(1, "Champions", r_min=4, f_min=4, m_min=4),
    Rule(2, "Loyal", f_min=4, m_min=4),
    Rule(3, "New Customers", r_min=4, f_max=2),
    Rule(4, "At Risk", r_max=2, f_min=3, m_min=3),
    Rule(5, "Lost", r_max=2, f_max=2),
)
FALLBACK_SEGMENT = "Potential"
RULE_LABELS = (*[rule.segment for rule in DEFAULT_RULES], FALLBACK_SEGMENT)


def create_rule_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Create a DataFrame of rules with one column per `Rule` field."""
    schema = "rule_id bigint, segment string, r_min int, r_max int, f_min int, f_max int, m_min int, m_max int"
    return create_small_df(spark, map(astuple, rules), schema)


def rule_label(rules: Sequence[Rule] = DEFAULT_RULES, prefix: str = "") -> Column:
    """Return the label of the first matching rule, or `FALLBACK_SEGMENT` if none matches."""
    return F.coalesce(
        *[F.when(rule.matches(prefix), rule.segment) for rule in rules],
        F.lit(FALLBACK_SEGMENT),
    )


def rule_segments(
    scores: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Add a `segment` column with the label of the first matching rule, or `FALLBACK_SEGMENT`."""
    return scores.withColumn("segment", rule_label(rules))


def assign_segments_from_rule_table(scores: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the lowest matching `rule_id`, its `segment` and the `matching_rules` count from a rule table of any size.

    Rules are evaluated once per distinct score triple, not per customer. `scores` is scanned twice.
    """
    matches_df = _join_matching_rules(scores.select(*SCORE_COLUMNS).distinct(), rules)
    assignments_df = matches_df.groupBy(*SCORE_COLUMNS).agg(
        F.min("rule_id").alias("rule_id"),
        F.min_by("segment", "rule_id").alias("segment"),
        F.count("*").cast("int").alias("matching_rules"),
    )
    segments_df = lookup(
        scores.drop("rule_id", "segment", "matching_rules"),
        assignments_df,
        SCORE_COLUMNS,
        "left",
    )
    return segments_df.fillna({"segment": FALLBACK_SEGMENT, "matching_rules": 0})


def compute_rule_coverage(
    scores: DataFrame, rules: DataFrame, tiles: int = 5
) -> DataFrame:
    """Count the customers each rule matches, and the customers and possible score triples it is the first to match.

    A rule with no `decided_triples` is unreachable: it is unsatisfiable or fully shadowed by earlier rules.
    """
    schema = "r_score int, f_score int, m_score int, customers bigint, triples int"
    possible_triples = [
        (*triple, 0, 1)
        for triple in product(range(1, tiles + 1), repeat=len(SCORE_COLUMNS))
    ]
    observed_df = scores.groupBy(*SCORE_COLUMNS).agg(
        F.count("*").alias("customers"), F.lit(0).alias("triples")
    )
    matches_df = materialize(
        _join_matching_rules(
            observed_df.unionByName(
                create_small_df(scores.sparkSession, possible_triples, schema)
            ),
            rules,
        )
    )
    match_counts_df = matches_df.groupBy("rule_id").agg(
        F.sum("customers").alias("matched_customers")
    )
    assignments_df = matches_df.groupBy(*observed_df.columns).agg(
        F.min("rule_id").alias("rule_id")
    )
    assignment_counts_df = assignments_df.groupBy("rule_id").agg(
        F.sum("customers").alias("decided_customers"),
        F.sum("triples").alias("decided_triples"),
    )
    rule_labels_df = rules.select("rule_id", "segment")
    return (
        rule_labels_df.join(match_counts_df, "rule_id", "left")
        .join(assignment_counts_df, "rule_id", "left")
        .fillna(0)
    )


def _join_matching_rules(triples_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each rule's id and label to the matching rows of `triples_df`, which has at most `tiles**3` distinct triples."""

    def is_within_bounds(triple: Column) -> Column:
        conditions = []
        for score in SCORE_COLUMNS:
            lower_bound = F.col(f"{score[0]}_min")
            upper_bound = F.col(f"{score[0]}_max")
            conditions += [
                lower_bound.isNull() | (triple[score] >= lower_bound),
                upper_bound.isNull() | (triple[score] <= upper_bound),
            ]
        return reduce(and_, conditions)

    candidates_df = rules.withColumn(
        "candidates",
        triples_df.agg(F.collect_list(F.struct(*triples_df.columns))).scalar(),
    )
    return candidates_df.select(
        "rule_id", "segment", F.inline(F.filter("candidates", is_within_bounds))
    )
